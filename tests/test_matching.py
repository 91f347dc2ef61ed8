"""Tests for connected components, edit-distance joins and nearest neighbours, checked against brute force."""

import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from levybook.operators.components import (
    _merge_edge_batches,
    connected_components,
    build_shared_key_edges,
    with_component,
)
from levybook.operators.edit_join import find_similar_pairs
from levybook.operators.nearest import find_nearest_neighbours
from tests.helpers import assert_same_rows, group_by_key, merge_overlapping_sets


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def add_typos(text: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "A", "É", "😀"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("tasks", [1, 3, 24])
def test_components_of_chain_star_and_random_graphs(
    table, configure, many_tasks, tasks
):
    configure({"spark.sql.shuffle.partitions": str(tasks)})
    rng = random.Random(4)
    chain_edges = list(pairwise(f"chain {n:03}" for n in range(120)))
    star_edges = [("hub", f"spoke {n}") for n in range(60)]
    random_edges = [(str(rng.randrange(90)), str(rng.randrange(90))) for _ in range(60)]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        ("", "é"),
        ("é", ""),
        ("loop", "loop"),
        ("loose", None),
    ]
    rows = connected_components(table(edges, "a string, b string")).collect()
    components = group_by_key((row.component, row.node) for row in rows)
    expected = merge_overlapping_sets(
        edge for edge in edges if None not in edge and edge[0] != edge[1]
    )
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in components.items())


def test_long_chain_converges_to_one_component(spark, many_tasks):
    components_df = connected_components(
        spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert [
        row["count"] for row in components_df.groupBy("component").count().collect()
    ] == [3001]


@pytest.mark.parametrize("spoke_length, root_length", [(1000, 10), (10, 1000)])
def test_edge_merge_uses_bounded_memory_with_long_node_ids(spoke_length, root_length):
    root, spoke_count = "R" * root_length, 150_000

    def generate_star_batches():
        columns = ["a", "b", "hash_a", "hash_b"]
        yield pa.record_batch([["hub"], [root], [-1], [-2]], columns)
        for start in range(0, spoke_count, 1000):
            spoke_ids = range(start, start + 1000)
            spokes = [str(n).zfill(spoke_length) for n in spoke_ids]
            yield pa.record_batch(
                [["hub"] * 1000, spokes, [-1] * 1000, spoke_ids], columns
            )

    baseline_bytes, peak_bytes, spokes = pa.total_allocated_bytes(), 0, []
    for batch in _merge_edge_batches(generate_star_batches()):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        assert set(batch["root"].unique().to_pylist()) <= {root, "hub"}
        spokes += [
            int(node) for node in batch["node"].to_pylist() if node not in (root, "hub")
        ]
    assert sorted(spokes) == list(range(spoke_count))
    assert peak_bytes < 80_000_000


def test_components_are_independent_of_batch_size(table, configure, monkeypatch):
    rng = random.Random(7)
    edges_df = table(
        [(str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(200)],
        "a string, b string",
    )
    expected = connected_components(edges_df).collect()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "9"})
    monkeypatch.setattr("levybook.operators.components.COMBINED_BYTES", 600)
    monkeypatch.setattr("levybook.operators.components.MERGES_PER_BATCH", 7)
    assert sorted(connected_components(edges_df).collect()) == sorted(expected)


def test_shared_key_edges_scale_linearly_and_ignore_null_keys(table):
    df = table(
        [*((n, "office") for n in range(100)), (100, None), (101, None), (102, "home")],
        "id int, at string",
    )
    edges_df = build_shared_key_edges(df, "id", ["at"])
    assert edges_df.count() == 100
    assert (
        with_component(df, "id", edges_df).select("component").distinct().count() == 4
    )


@pytest.mark.parametrize("max_edits, bucket_size", [(1, 64), (2, 64), (2, 6)])
def test_finds_all_pairs_within_edit_distance(table, max_edits, bucket_size):
    rng = random.Random(5)
    # Synthetic names, many of which share long substrings.
    base_names = [
        "",
        "A",
        "AB",
        "AAAAAA",
        "ORM, VELDA",
        "X" * 70,
        *(f"{n * 7919:05} HOLDINGS LLC" for n in range(12)),
    ]
    rows = [
        (rng.choice(["11111", None]), add_typos(base_name, rng))
        for base_name in base_names
        for _ in range(16)
    ]
    expected = [
        (block, a, b, edits)
        for block, texts in group_by_key(set(rows)).items()
        for a, b in combinations(sorted(texts), 2)
        if abs(len(a) - len(b)) <= max_edits
        and (edits := edit_distance(a, b)) <= max_edits
    ]
    names_df = table([*rows, ("11111", None)], "block string, name string")
    assert len(expected) > 100
    assert_same_rows(
        find_similar_pairs(names_df, ["block"], "name", max_edits, bucket_size),
        expected,
    )


@pytest.mark.parametrize("count", [1, 3])
def test_nearest_neighbours_with_ties_duplicates_and_outliers(table, many_tasks, count):
    rng = random.Random(6)
    points = [
        *(
            ("wide", rng.lognormvariate(0, 3), rng.lognormvariate(9, 1))
            for _ in range(200)
        ),
        *(
            ("grid", float(rng.randrange(1, 7)), float(rng.randrange(1, 7)))
            for _ in range(120)
        ),
        *[(None, 5.0, 5.0)] * 40,
        *[
            (None, 6.0, 5.0),
            ("wide", 1e-90, 1e90),
            ("wide", 1e90, 1e-90),
            ("alone", 1.0, 1.0),
        ],
        *[("pair", 1.0, 2.0), ("pair", 900.0, 0.1)],
    ]
    rows = [(f"p{n}", *point) for n, point in enumerate(points)]
    expected = []
    for key, group, x, y in rows:
        candidates = [
            (abs(x2 - x) / x + abs(y2 - y) / y, k)
            for k, g, x2, y2 in rows
            if g == group and k != key
        ]
        expected += [
            (key, rank, k, distance)
            for rank, (distance, k) in enumerate(sorted(candidates)[:count], 1)
        ]
    parcels_df = table(rows, "key string, area string, size double, value double")
    assert_same_rows(
        find_nearest_neighbours(parcels_df, ["area"], "key", "size", "value", count),
        expected,
    )
