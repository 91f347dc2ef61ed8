"""Simple tree matching (Yang, 1991) that is exact for child lists of any length.

Identical subtrees are interned, so each distinct pair is compared once. Lists are aligned in linear space
(Hirschberg, 1975), vectorized over each row of the dynamic programming (DP) table.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np

# Extra score for matching text, which disambiguates unnamed siblings.
TEXT_BONUS = 0.5

Alignment = list[tuple[int, int, "Alignment"]]


class Outline:
    """The parts of a subtree used for matching. If it has texts, its `shape` is the same subtree without them."""

    def __init__(self, label: str, texts: frozenset, children: tuple["Outline", ...]):
        self.label = label
        self.texts = texts
        self.children = children
        self.all_texts = texts.union(*(child.all_texts for child in children))
        self.shape: Outline | None = None


class TreeMatcher:
    """Builds and matches the outlines of two trees."""

    def __init__(self):
        self._outlines: dict[tuple, Outline] = {}
        self._sizes: dict[tuple[Outline, Outline], float] = {}

    def outline(
        self, label: str, texts: frozenset, children: Sequence[Outline]
    ) -> Outline:
        key = label, texts, tuple(children)
        if key not in self._outlines:
            outline = self._outlines[key] = Outline(*key)
            if outline.all_texts:
                outline.shape = self.outline(
                    label, frozenset(), [child.shape or child for child in children]
                )
        return self._outlines[key]

    def size(self, left: Outline, right: Outline) -> float:
        """Return the size of the maximum matching that preserves labels, parents and sibling order."""
        if left.label != right.label:
            return 0.0
        root_score = 1.0 if left.texts.isdisjoint(right.texts) else 1.0 + TEXT_BONUS
        if not left.children or not right.children:
            return root_score
        if (left, right) not in self._sizes:
            self._sizes[left, right] = root_score + float(
                self._last_row(left.children, right.children)[-1]
            )
        return self._sizes[left, right]

    def align(self, left: Outline, right: Outline) -> Alignment:
        """Return the child pairs in the maximum matching, breaking ties in favour of earlier children."""
        pairs = list(self._pairs(left.children, right.children, 0, 0))
        return [
            (i, j, self.align(left.children[i], right.children[j])) for i, j in pairs
        ]

    def _pairs(
        self, left: Sequence[Outline], right: Sequence[Outline], i: int, j: int
    ) -> Iterator[tuple[int, int]]:
        # Identical subtrees are always an optimal match, so a common prefix needs no search.
        prefix_len = 0
        while (
            prefix_len < min(len(left), len(right))
            and left[prefix_len] is right[prefix_len]
        ):
            yield i + prefix_len, j + prefix_len
            prefix_len += 1
        left = left[prefix_len:]
        right = right[prefix_len:]
        i = i + prefix_len
        j = j + prefix_len
        if not left or not right:
            return
        if len(left) == 1:
            if (gains := next(self._gains(left, right))).any():
                yield i, j + int(gains.argmax())
            return
        mid = len(left) // 2
        forward = self._last_row(left[:mid], right)
        total = forward + self._last_row(left[mid:][::-1], right[::-1])[::-1]
        split = int(np.where(total == total.max(), forward, -1).argmax())
        yield from self._pairs(left[:mid], right[:split], i, j)
        yield from self._pairs(left[mid:], right[split:], i + mid, j + split)

    def _last_row(
        self, left: Sequence[Outline], right: Sequence[Outline]
    ) -> np.ndarray:
        """Return the last DP row: the maximum matching size of `left` against each prefix of `right`."""
        row = np.zeros(len(right) + 1)
        for gains in self._gains(left, right):
            row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + gains))
        return row

    def _gains(
        self, left: Sequence[Outline], right: Sequence[Outline]
    ) -> Iterator[np.ndarray]:
        """Yield each `left` outline's matching sizes against `right`. Pairs with no shared text match by shape."""
        outline_ids = {}
        shape_ids = {}
        text_index = defaultdict(list)
        right_to_outline = np.array(
            [outline_ids.setdefault(other, len(outline_ids)) for other in right]
        )
        outline_to_shape = np.array(
            [
                shape_ids.setdefault(other.shape or other, len(shape_ids))
                for other in outline_ids
            ]
        )
        for other in outline_ids:
            for text in other.all_texts:
                text_index[text].append(other)
        for outline, run in groupby(left):
            sizes = np.array(
                [self.size(outline.shape or outline, shape) for shape in shape_ids]
            )[outline_to_shape]
            for other in {
                other
                for text in outline.all_texts
                for other in text_index.get(text, ())
            }:
                sizes[outline_ids[other]] = self.size(outline, other)
            gains = sizes[right_to_outline]
            yield from (gains for _ in run)
