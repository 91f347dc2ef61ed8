"""A minimal acyclic transducer from words to id sequences (Mihov and Maurel, 2001), stored in flat arrays.

Each id is emitted as soon as the input prefix determines it. Words whose suffixes then produce the same ids share
suffix states, just as words with a common prefix share states in a trie.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from levybook.llm.batches import Ragged, lengths_to_offsets

# The end-of-word label and the alphabet size.
END, LABELS = 256, 257


class Transducer(NamedTuple):
    """Arcs sorted by the key `state * LABELS + label`, with their targets and outputs. The start state comes last."""

    keys: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    output_offsets: np.ndarray

    @classmethod
    def compile(cls, entries: Mapping[bytes, Sequence[int]]) -> "Transducer":
        states: dict[tuple, int] = {(): 0}

        def build_state(words: list[bytes], depth: int, emitted: int) -> int:
            arcs = []
            for label, group in groupby(
                words, lambda word: word[depth] if depth < len(word) else END
            ):
                group = list(group)
                prefix = (
                    commonprefix([entries[word] for word in group])
                    if len(group) > 1
                    else entries[group[0]]
                )
                target = (
                    0 if label == END else build_state(group, depth + 1, len(prefix))
                )
                arcs.append((label, target, tuple(prefix[emitted:])))
            return states.setdefault(tuple(sorted(arcs)), len(states))

        build_state(sorted(entries), 0, 0)
        arcs = [
            (state * LABELS + label, *rest)
            for state_arcs, state in states.items()
            for label, *rest in state_arcs
        ]
        return cls(
            np.array([key for key, _, _ in arcs], np.int64),
            np.array([target for _, target, _ in arcs], np.int32),
            np.fromiter(chain.from_iterable(output for _, _, output in arcs), np.int32),
            lengths_to_offsets([len(output) for _, _, output in arcs]),
        )

    @property
    def state_count(self) -> int:
        return int(self.keys[-1]) // LABELS + 1 if len(self.keys) else 1

    def look_up(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Look up a batch of words. Return a mask of the known words and each word's ids (empty if unknown)."""
        count = len(words.lengths)
        is_known = np.zeros(count, bool)
        traversed = [np.empty((2, 0), np.int64)]
        active = np.arange(count if len(self.keys) else 0)
        states = np.full(len(active), self.state_count - 1)
        positions = words.offsets[active]
        labels = np.insert(words.values.astype(np.int16), words.offsets[1:], END)
        while len(active):
            lookup_keys = states * LABELS + labels[positions + active]
            arcs = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            exists = self.keys[arcs] == lookup_keys
            states = self.targets[arcs].astype(np.int64)
            traversed.append(
                np.stack([active, arcs])[
                    :, self.output_offsets[arcs] < self.output_offsets[arcs + 1]
                ]
            )
            is_known[active[exists & (states == 0)]] = True
            still_active = exists & (states > 0)
            active = active[still_active]
            states = states[still_active]
            positions = positions[still_active] + 1
        steps = np.concatenate(traversed, axis=1)
        rows, arcs = steps[:, is_known[steps[0]]]
        outputs = Ragged(self.outputs, self.output_offsets).take(arcs)
        return is_known, Ragged.of_unordered(
            np.repeat(rows, outputs.lengths), outputs.values, count
        )
