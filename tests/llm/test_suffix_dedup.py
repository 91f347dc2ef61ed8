"""Test suffix-array deduplication against a brute-force sliding-window search."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from levybook.llm.batches import Ragged
from levybook.llm.burrows_wheeler import (
    build_bounded_lcp_array,
    build_suffix_array,
    concat_with_sentinels,
)
from levybook.llm.documents import build_doc_key
from levybook.llm.suffix_dedup import remove_repeated_bytes, suffix_array_dedup
from levybook.operators.skew import HOT_ROWS_SETTING
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_clashing_columns_preserved,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)


def brute_force_dedup(texts, length):
    """Yield the retained bytes and removed spans for each text, in input order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", removed_mask)
        )
        yield kept_bytes, [run.span() for run in re.finditer(b"\1+", removed_mask)]


def assert_matches_brute_force(docs, length, **options):
    sorted_docs = [
        row[2:]
        for row in docs.select(*build_doc_key(), "doc_id", "text")
        .distinct()
        .sort("id", "tag")
        .collect()
    ]
    expected = dict(
        zip(sorted_docs, brute_force_dedup((text for _, text in sorted_docs), length))
    )
    deduped = remove_repeated_bytes(docs, length, **options)
    rows = deduped.collect()
    assert len(rows) == docs.count()
    for row in rows:
        kept_bytes, spans = expected[row.doc_id, row.text]
        assert (bytes(row.kept_bytes), [tuple(span) for span in row.removed]) == (
            kept_bytes,
            spans,
        )
        assert row.n_removed == sum(end - start for start, end in spans)
    return deduped


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", max_size=30), min_size=1, max_size=6), st.integers(1, 12)
)
def test_builds_bounded_lcp_array_from_bwt(texts, max_lcp):
    symbols = concat_with_sentinels(Ragged.of_texts(pa.array(texts)))
    suffixes = sorted(symbols[start:].tolist() for start in range(len(symbols)))
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == [len(symbols) - len(suffix) for suffix in suffixes]
    expected_lcp = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]
    assert (
        build_bounded_lcp_array(symbols[suffix_array - 1], max_lcp).tolist()
        == np.minimum(expected_lcp, max_lcp).tolist()
    )


def test_matches_brute_force_on_duplicates_periodic_text_and_edge_cases(table):
    rng = random.Random(1)
    base_texts = [random_text(rng, 150) for _ in range(6)]
    texts = [
        *(
            apply_random_edits(rng, rng.choice(base_texts), rng.randrange(6))
            for _ in range(40)
        ),
        base_texts[0] * 3,
    ]
    texts += [
        "a" * 99,
        "b" * 100,
        "b" * 100,
        "c" * 101,
        "d" * 5000,
        "xyz" * 60,
        "e" * 60,
        "e" * 60,
    ]
    docs = with_clashing_columns(
        table([*enumerate(texts), *make_edge_case_documents(rng)], DOCS_SCHEMA)
    )
    assert_clashing_columns_preserved(assert_matches_brute_force(docs, 100))


@pytest.mark.parametrize("length", [1, 11])
def test_skewed_anchors_are_searched_exhaustively(table, configure, many_tasks, length):
    configure({HOT_ROWS_SETTING: "20"})
    rng = random.Random(length)
    texts = ["".join(rng.choices("aab", k=rng.randrange(80))) for _ in range(150)]
    assert_matches_brute_force(
        table(enumerate(texts), DOCS_SCHEMA), length, shard_bytes=200
    )


def test_kept_text_drops_partial_utf8_characters(table):
    # The two emoji share their first three bytes, and é and © share their last byte.
    rows = remove_repeated_bytes(
        table([(1, "é shared 😀"), (2, "a© shared 😁b"), (3, None)], DOCS_SCHEMA), 8
    ).collect()
    assert {row.doc_id: row.kept_text for row in rows} == {
        1: "é shared 😀",
        2: "ab",
        3: None,
    }
    assert {bytes(row.kept_bytes) for row in rows if row.doc_id == 2} == {b"a\xc2\x81b"}


def test_handles_empty_input(table):
    assert remove_repeated_bytes(table([], DOCS_SCHEMA)).collect() == []


def test_matches_brute_force_on_sample_corpus(spark, small_county):
    ids, texts = zip(
        *sorted(read_sample_rows(small_county, "documents", "doc_id", "text"))
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (kept_bytes, spans) in zip(
            ids, texts, brute_force_dedup(texts, 100)
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(suffix_array_dedup(spark, small_county), expected)
