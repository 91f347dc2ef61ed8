"""Tests for the grouped prefix join, using brute-force pairwise comparison as the reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from levybook.llm import jaccard
from levybook.llm.hashing import WORD_PATTERN
from levybook.llm.jaccard import (
    LINKED_DOCUMENTS_SQL,
    drop_near_duplicates,
    jaccard_components,
    find_similar_components,
    find_similar_pairs,
)
from levybook.operators.skew import HOT_ROWS_SETTING
from tests.helpers import assert_same_rows, merge_overlapping_sets
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_clashing_columns_preserved,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
    run_corpus_sql,
    with_clashing_columns,
)


def reference_shingles(text, shingle_size):
    words = re.findall(WORD_PATTERN.encode(), (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, threshold):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and (
            similarity := Fraction(overlap, len(a) + len(b) - overlap)
        ) >= Fraction(str(threshold)):
            yield i, j, float(similarity)


def brute_force_clusters(rows, shingle_size, threshold):
    shingle_sets = [reference_shingles(text, shingle_size) for _, text in rows]
    edges = [pair[:2] for pair in brute_force_similar_pairs(shingle_sets, threshold)]
    for component in merge_overlapping_sets([*([n] for n in range(len(rows))), *edges]):
        component_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        yield from ((rows[n][0], len(shingle_sets[n]), component_id) for n in component)


def make_near_duplicate_chains(rng):
    """Repeatedly copy and edit documents so that components form chains and many pairs fall near any threshold."""
    texts = [random_text(rng, num_words) for num_words in (8, 30, 60, 60, 120)]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(3)))
    return list(enumerate(texts))


def results(components_df):
    return components_df.select("doc_id", "n_shingles", "component_id")


def test_components_match_brute_force_for_chains_and_edge_cases(table):
    rng = random.Random(3)
    cases = enumerate(["One Two", "one\ttwo", "two one", "É", "é"], 500)
    rows = [*make_near_duplicate_chains(rng), *cases, *make_edge_case_documents(rng)]
    assert_same_rows(
        results(
            find_similar_components(with_clashing_columns(table(rows, DOCS_SCHEMA)))
        ),
        brute_force_clusters(rows, 5, 0.8),
    )


def test_components_match_brute_force_for_small_sets_of_hot_shingles(
    table, configure, many_tasks
):
    configure({HOT_ROWS_SETTING: "15", "spark.sql.shuffle.partitions": "3"})
    rng = random.Random(4)
    rows = [
        (doc_id, random_text(rng, rng.randrange(4, 14), vocabulary=22))
        for doc_id in range(250)
    ]
    assert_same_rows(
        results(find_similar_components(table(rows, DOCS_SCHEMA), 1, 0.6)),
        brute_force_clusters(rows, 1, 0.6),
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(table):
    boundary_rows = [
        (900, "a b c d e f g h i j k l"),
        (901, "a b c d e f g h i"),
        (902, "a b c d e f g h"),
    ]
    rows = [*make_near_duplicate_chains(random.Random(5)), *boundary_rows]
    id_by_shingles = {}
    members = [
        (doc_id, id_by_shingles.setdefault(reference_shingles(text, 3), doc_id))
        for doc_id, text in rows
    ]
    ids = list(id_by_shingles.values())
    expected = [
        (ids[i], ids[j], similarity)
        for i, j, similarity in brute_force_similar_pairs(list(id_by_shingles), 0.7)
    ]
    actual = find_similar_pairs(table(rows, DOCS_SCHEMA), 3, 0.7)
    assert (900, 901, 0.7) in expected
    assert_same_rows(actual.members, members)
    assert_same_rows(actual.pairs, expected)


def test_deduplicates_large_cluster_without_comparing_all_pairs(table, monkeypatch):
    candidate_counts = []
    original_verify = jaccard._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    rng = random.Random(6)
    base_text = random_text(rng, 200)
    unique_text = random_text(rng, 50)
    near_duplicates = [
        (0, base_text),
        (0, base_text),
        *((n, apply_random_edits(rng, base_text, 2)) for n in range(1, 600)),
    ]
    unrelated_rows = [(700, unique_text), (701, None), (702, ""), (703, "")]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(table([*near_duplicates, *unrelated_rows], DOCS_SCHEMA))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [near_duplicates[0], *unrelated_rows]
    )
    assert_clashing_columns_preserved(deduplicated_df)
    assert sum(candidate_counts) < 20 * len(near_duplicates)


def test_empty_input_returns_no_rows(table):
    assert drop_near_duplicates(table([], DOCS_SCHEMA)).collect() == []


def test_rejects_zero_threshold(table):
    with pytest.raises(ValueError):
        find_similar_components(table([], DOCS_SCHEMA), threshold=0)


def test_sample_corpus_matches_reference(spark, county):
    assert_same_rows(
        jaccard_components(spark, county), run_corpus_sql(county, LINKED_DOCUMENTS_SQL)
    )
