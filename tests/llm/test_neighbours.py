"""Test sharded small-world nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from levybook.llm import neighbours
from levybook.llm.neighbours import (
    build_index,
    measure_recall,
    find_nearest_neighbours,
    small_world_neighbours,
)
from levybook.llm.small_world import Graph
from tests.helpers import assert_same_rows
from tests.llm.corpora import read_sample_rows, with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(rows, query_ids, count=10):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[ids == query_id], axis=1)
        nearest = [
            i for i in np.lexsort((ids, distances))[: count + 1] if ids[i] != query_id
        ][:count]
        yield from (
            (query_id, rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(nearest, 1)
        )


def recall(actual, expected):
    expected = {(row[0], row[2]) for row in expected}
    return len(expected & {(row[0], row[2]) for row in actual}) / len(expected)


def test_recall_on_full_shard_of_random_vectors():
    vectors = np.random.default_rng(1).normal(size=(neighbours.SHARD_ROWS + 100, 64))
    graph = Graph.build(vectors[100:], neighbours.LINKS)
    queries = vectors[:100]
    assert graph.layer_sizes.tolist() == [
        12_000,
        750,
        46,
        2,
    ] and graph.neighbours.shape == (12_798 * 32,)
    actual = graph.search(queries, neighbours.BEAM)[:, :10]
    expected = (
        np.argsort(np.linalg.norm(graph.vectors - query, axis=1))[:10]
        for query in queries
    )
    assert (
        np.mean(
            [
                np.isin(expected_ids, actual_ids).mean()
                for expected_ids, actual_ids in zip(expected, actual)
            ]
        )
        >= 0.95
    )


def test_searches_clustered_and_duplicate_vectors_across_shards_and_blocks(
    table, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 25)
    rng = np.random.default_rng(2)
    vectors = (
        1000
        + rng.normal(size=(20, 16))[rng.integers(20, size=3000)]
        + rng.normal(size=(3000, 16)) / 100
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings = table(rows, VECTORS_SCHEMA)
    index = build_index(embeddings, shard_rows=1000)
    queries = embeddings.filter("vec_id % 50 = 0")
    expected = list(brute_force_neighbours(rows, range(0, 3000, 50)))
    assert index.shards.count() == 3
    assert_same_rows(find_nearest_neighbours(index, queries, beam=None), expected)
    recall_score = recall(
        find_nearest_neighbours(index, queries, beam=20).collect(), expected
    )
    assert recall_score >= 0.95 and measure_recall(
        index, queries, beam=20
    ) == pytest.approx(recall_score)


def test_ignores_invalid_rows_and_duplicate_ids(table):
    valid_rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, -1.0]), (4, [1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    edge_case_rows = [
        valid_rows[0],
        (2, [5.0, 5.0]),
        (None, [1.0, 1.0]),
        (20, [1.0] * 5000),
    ]
    embeddings = with_clashing_columns(
        table(
            [*valid_rows, *enumerate(invalid_vectors, 10), *edge_case_rows],
            VECTORS_SCHEMA,
        )
    )
    assert_same_rows(
        find_nearest_neighbours(build_index(embeddings), embeddings),
        brute_force_neighbours(valid_rows, [1, 2, 3, 4]),
    )


def test_empty_index_returns_no_neighbours(table):
    assert (
        find_nearest_neighbours(
            build_index(table([], VECTORS_SCHEMA)), table([(1, [1.0])], VECTORS_SCHEMA)
        ).collect()
        == []
    )


def test_recall_on_sample_corpus(spark, large_county):
    rows = read_sample_rows(large_county, "embeddings", "vec_id", "embedding")
    expected = list(
        brute_force_neighbours(
            rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
        )
    )
    actual = small_world_neighbours(spark, large_county).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
