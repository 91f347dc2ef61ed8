"""Tests for source targets, Pareto sampling and source mixing."""

import random
import re
from collections import Counter

import pytest

from levybook.llm.mixing import (
    SOURCE_TARGETS_SQL,
    MixConfig,
    _with_sampling_columns,
    allocate_copies,
    mix_sources,
    pareto_source_mix,
)
from tests.helpers import assert_same_rows, get_final_plan, group_by_key
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    make_edge_case_documents,
    run_corpus_sql,
    with_clashing_columns,
)

SOURCED_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def make_corpus(rng, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, "w " * rng.randrange(1, 400), source)
        for doc_id, source in enumerate(sources)
    ]


def test_samples_lowest_pareto_ranks_up_to_target_size(table):
    docs = table(
        make_corpus(random.Random(1), a=900, b=300, c=200), SOURCED_DOCS_SCHEMA
    )
    config = MixConfig()
    draws = {
        row.doc_id: row.draw
        for row in _with_sampling_columns(docs, config, "doc_id").collect()
    }
    for rows in group_by_key(
        (row.source, row) for row in allocate_copies(docs, config).collect()
    ).values():
        base_copies, remaining_size = divmod(rows[0].target, rows[0].source_size)
        if remaining_size:
            assert sum(row.inclusion * row.size for row in rows) == pytest.approx(
                remaining_size
            )
            assert len({row.inclusion for row in rows}) > 1
            rows.sort(
                key=lambda row: draws[row.doc_id]
                / (1 - draws[row.doc_id])
                * (1 - row.inclusion)
                / row.inclusion
            )
        for row in rows:
            assert row.copies == base_copies + (row.size / 2 <= remaining_size)
            remaining_size -= row.size


def test_redistributes_excess_from_capped_sources_iteratively(table):
    rows = [
        (1, "w " * 910, "Z"),
        (2, "w " * 80, "a"),
        (3, "w " * 10, "é"),
        (4, "", None),
    ]
    allocated = allocate_copies(table(rows, SOURCED_DOCS_SCHEMA)).select(
        "source", "target"
    )
    assert_same_rows(allocated, [("Z", 730.0), ("a", 240.0), ("é", 30.0), (None, 0.0)])


def test_computes_targets_for_many_sources_across_partitions(table, many_tasks):
    rng = random.Random(3)
    sizes = {
        source: int(rng.lognormvariate(2, 1.5))
        for source in [*sorted(f"host{n}" for n in range(2000)), None]
    }
    uncapped, targets = {source: i % 3 + 1 for i, source in enumerate(sizes)}, {}
    while uncapped:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped.values()
        )
        shares = {
            source: size_per_weight * weight for source, weight in uncapped.items()
        }
        targets |= {
            source: 3.0 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        } or shares
        uncapped = {
            source: weight
            for source, weight in uncapped.items()
            if source not in targets
        }
    docs = table(
        [
            (doc_id, "w " * size, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
        SOURCED_DOCS_SCHEMA,
    )
    assert dict(
        allocate_copies(docs).select("source", "target").collect()
    ) == pytest.approx(targets)


def test_applies_configured_weights_volume_and_preference(table):
    rows = [
        (doc_id, "w w", ["a", None, "unnamed"][doc_id % 3]) for doc_id in range(6000)
    ]
    config = MixConfig({"a": 1, None: 3}, volume=2 / 3, preference="doc_id % 2")
    counts = Counter(
        (row.source, row.doc_id % 2)
        for row in mix_sources(table(rows, SOURCED_DOCS_SCHEMA), config).collect()
    )
    assert (
        counts["a", 0] + counts["a", 1] == 1000
        and counts[None, 0] + counts[None, 1] == 3000
        and len(counts) == 4
    )
    assert counts["a", 1] == pytest.approx(625, abs=40)


def test_mix_matches_allocation_with_edge_cases_after_repartition(table, many_tasks):
    rng = random.Random(2)
    rows = [
        *make_corpus(rng, a=200, b=50),
        *((*row, None) for row in make_edge_case_documents(rng)),
    ]
    docs = with_clashing_columns(table(rows, SOURCED_DOCS_SCHEMA))
    allocated = allocate_copies(docs).collect()
    mixed = mix_sources(docs.repartition(5))
    assert len(allocated) == len(rows) and all(
        row.copies == 0 for row in allocated if not row.size
    )
    assert_same_rows(
        mixed.select("doc_id"),
        [(row.doc_id,) for row in allocated for _ in range(row.copies)],
    )
    assert mixed.columns == docs.columns
    assert_clashing_columns_preserved(mixed)


def test_plan_has_no_shuffle_or_python_udf(spark, small_county):
    plan = get_final_plan(
        mix_sources(spark.read.parquet(f"{small_county}/documents.parquet"))
    )
    assert not re.search("ShuffleQueryStage|Python|Arrow", plan)


def test_handles_empty_input(table):
    assert mix_sources(table([], SOURCED_DOCS_SCHEMA)).collect() == []


def test_meets_source_targets_on_sample_corpus(spark, county):
    mixed = pareto_source_mix(spark, county)
    targets = run_corpus_sql(county, SOURCE_TARGETS_SQL)
    assert_same_rows(mixed.select(targets.column_names), targets)
    for rows in group_by_key((row.source, row) for row in mixed.collect()).values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        assert all(row.taken <= 3 * row.size for row in rows)
