"""Test tree matching against a dynamic programming reference that compares all pairs of children."""

import random

import pytest

from levybook.llm.tree_matching import TEXT_BONUS, TreeMatcher


def random_tree(matcher, rng, widths, label="root"):
    child_count = rng.randrange(widths[0]) if widths else 0
    children = [
        random_tree(matcher, rng, widths[1:], rng.choice("aab"))
        for _ in range(child_count)
    ]
    return matcher.outline(
        label, frozenset(rng.sample(range(8), rng.randrange(3))), children
    )


def node_match_score(left, right):
    return 1 + TEXT_BONUS * bool(left.texts & right.texts)


def max_alignment_score(left, right):
    if left.label != right.label:
        return 0
    row = [0] * (len(right.children) + 1)
    for left_child in left.children:
        prev_row, row = row, [0]
        for j, right_child in enumerate(right.children):
            row.append(
                max(
                    row[j],
                    prev_row[j + 1],
                    prev_row[j] + max_alignment_score(left_child, right_child),
                )
            )
    return node_match_score(left, right) + row[-1]


def alignment_score(left, right, alignment):
    assert left.label == right.label
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(alignment, alignment[1:]))
    children_score = sum(
        alignment_score(left.children[i], right.children[j], pairs)
        for i, j, pairs in alignment
    )
    return node_match_score(left, right) + children_score


@pytest.mark.parametrize("widths", [(200,), (80, 4), (5, 4, 4)])
def test_alignment_has_maximum_score(widths):
    rng = random.Random(1)
    for _ in range(15):
        matcher = TreeMatcher()
        left = random_tree(matcher, rng, widths)
        right = random_tree(matcher, rng, widths)
        score = alignment_score(left, right, matcher.align(left, right))
        assert score == matcher.size(left, right) == max_alignment_score(left, right)
