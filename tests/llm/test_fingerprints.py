"""Tests for fingerprint decoding against exact set differences, and for pairing documents with their successors."""

import random

import numpy as np
import xxhash

from levybook.llm.documents import build_doc_key
from levybook.llm.fingerprints import (
    PARTS,
    WIDTH,
    compare_fingerprints,
    compare_versions,
    with_fingerprint,
)
from levybook.llm.successors import with_successor
from tests.helpers import assert_same_rows, get_final_plan
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_clashing_columns_preserved,
    make_edge_case_documents,
    with_clashing_columns,
)

VERSIONS_SCHEMA = "old string, new string"


def reference_line_hashes(text):
    lines = {line.strip() for line in (text or "").encode().split(b"\n")} - {b""}
    return {
        int(np.uint64(xxhash.xxh3_64_intdigest(line)).view(np.int64)) for line in lines
    }


def make_version_pair(rng, num_shared, num_removed, num_added):
    lines = [
        f"paragraph é {rng.random()}"
        for _ in range(num_removed + num_shared + num_added)
    ]
    return "\n".join(lines[: num_removed + num_shared]), "\r\n\n".join(
        reversed(lines[num_removed:])
    )


def test_compare_versions_recovers_all_differences(table):
    rng = random.Random(1)
    rows = [
        make_version_pair(rng, *(rng.randrange(40) for _ in range(3)))
        for _ in range(200)
    ]
    rows += [make_version_pair(rng, 30_000, 1, 1), make_version_pair(rng, 5, 9000, 3)]
    rows += [(None, None), ("", " \n"), (None, "a"), (None, "a")]
    diff_df = compare_versions(
        with_clashing_columns(table(rows, VERSIONS_SCHEMA)), "old", "new"
    )
    results = diff_df.collect()
    assert len(results) == len(rows)
    for row in results:
        old = reference_line_hashes(row.old)
        new = reference_line_hashes(row.new)
        assert (row.difference.removed, row.difference.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.difference.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (
            len(old ^ new)
            <= row.difference.cells
            <= 40 * len(old ^ new) + PARTS * WIDTH
        )
    assert_clashing_columns_preserved(diff_df)


def test_stored_fingerprints_decode_small_diffs_and_return_null_for_large_diffs(table):
    rng = random.Random(2)
    rows = [
        make_version_pair(rng, 5000, 2, 1),
        make_version_pair(rng, 3, 50, 50),
        make_version_pair(rng, 9, 0, 0),
        (None, ""),
    ]
    fingerprints_df = with_fingerprint(
        with_fingerprint(table(rows, VERSIONS_SCHEMA), "old", "a"), "new", "b"
    )
    small, large, unchanged, empty = compare_fingerprints(
        fingerprints_df, "a", "b"
    ).collect()
    assert small.difference.removed == sorted(
        reference_line_hashes(small.old) - reference_line_hashes(small.new)
    )
    assert small.difference.likeness == 5000 / 5003 and large.difference is None
    assert (
        unchanged.a == unchanged.b
        and empty.a == empty.b
        and len(small.a) == len(empty.a)
    )
    assert (
        compare_fingerprints(table([(None, small.a)], VERSIONS_SCHEMA), "old", "new")
        .first()
        .difference
        is None
    )


def test_with_successor_handles_edge_cases_and_skewed_duplicates(table, many_tasks):
    rng = random.Random(3)
    rows = [
        *((n * 7, f"text {n}") for n in range(140)),
        *[(351, "hot")] * 70,
        *make_edge_case_documents(rng),
    ]
    docs_df = with_clashing_columns(table(rng.sample(rows, len(rows)), DOCS_SCHEMA))
    ordered = [
        row[2:]
        for row in docs_df.select(*build_doc_key(), "doc_id", "text")
        .distinct()
        .sort("id", "tag")
        .collect()
    ]
    expected = [
        (*row, next_row[1], rows.count(row))
        for row, next_row in zip(ordered, ordered[1:] + ordered[:1])
    ]
    assert_same_rows(with_successor(docs_df), expected)
    assert get_final_plan(with_successor(docs_df)).count("ShuffleQueryStage") == 2


def test_single_document_is_its_own_successor_and_empty_input_returns_no_rows(table):
    assert with_successor(table([(1, "a")], DOCS_SCHEMA)).collect() == [
        (1, "a", "a", 1)
    ]
    assert (
        compare_versions(
            with_fingerprint(with_successor(table([], DOCS_SCHEMA))),
            "text",
            "next_text",
        ).collect()
        == []
    )
