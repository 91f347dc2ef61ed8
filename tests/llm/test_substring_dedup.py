"""Test substring deduplication by window doubling against a brute-force sliding-window search."""

import random
import re

import pytest

from levybook.llm import substring_dedup
from levybook.llm.documents import build_doc_key
from levybook.llm.hashing import WORD_PATTERN
from levybook.llm.substring_dedup import (
    UNSHARED_WORDS_SQL,
    doubling_substring_dedup,
    remove_shared_windows,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_clashing_columns_preserved,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
    run_corpus_sql,
    with_clashing_columns,
)


def brute_force_dedup(docs, window):
    first_key_by_window = {}
    for *key, doc_id, text in (
        docs.select(*build_doc_key(), "doc_id", "text").sort("id", "tag").collect()
    ):
        words, removed = re.findall(WORD_PATTERN, text or ""), set()
        for start in range(len(words) - window + 1):
            if (
                first_key_by_window.setdefault(
                    tuple(words[start : start + window]), key
                )
                != key
            ):
                removed.update(range(start, start + window))
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def results(df):
    return df.select("doc_id", "n_words", "n_removed", "kept_text")


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(table):
    rng = random.Random(2)
    base_texts = [random_text(rng, 80) for _ in range(5)]
    short_text = random_text(rng, 12)
    window_text = random_text(rng, 13)
    texts = [
        apply_random_edits(rng, rng.choice(base_texts), rng.randrange(8))
        for _ in range(40)
    ]
    texts += [
        short_text,
        short_text,
        window_text,
        window_text.replace(" ", "\n\t"),
        window_text.upper(),
        f"{random_text(rng, 20)} " * 3,
    ]
    rows = [*enumerate(texts), *make_edge_case_documents(rng)]
    deduped = remove_shared_windows(with_clashing_columns(table(rows, DOCS_SCHEMA)))
    assert_same_rows(results(deduped), brute_force_dedup(table(rows, DOCS_SCHEMA), 13))
    assert_clashing_columns_preserved(deduped)


@pytest.mark.parametrize("window, seed_words", [(1, 4), (7, 1), (9, 4)])
def test_handles_hot_keys_from_small_vocabulary(table, many_tasks, window, seed_words):
    rng = random.Random(window)
    docs = table(
        [
            (doc_id, random_text(rng, rng.randrange(40), vocabulary=3))
            for doc_id in range(120)
        ],
        DOCS_SCHEMA,
    )
    assert_same_rows(
        results(remove_shared_windows(docs, window, seed_words)),
        brute_force_dedup(docs, window),
    )


def test_doubling_stops_when_no_candidates_remain(table, monkeypatch):
    lengths = []
    original_windows = substring_dedup._windows

    def spy_windows(spans, level_lengths, *args):
        lengths.append(level_lengths[-1])
        return original_windows(spans, level_lengths, *args)

    monkeypatch.setattr(substring_dedup, "_windows", spy_windows)
    rows = [
        (doc_id, " ".join(f"{doc_id}-{n}" for n in range(40))) for doc_id in range(5)
    ]
    assert {
        row.n_removed
        for row in remove_shared_windows(table(rows, DOCS_SCHEMA)).collect()
    } == {0} and lengths == [4]


def test_removed_spans_use_word_offsets(table):
    deduped = remove_shared_windows(
        table([(1, "a b c"), (2, "x a b c y a b c")], DOCS_SCHEMA), window=3
    )
    assert deduped.filter("doc_id = 2").first().removed == [(1, 4), (5, 8)]


def test_handles_empty_input(table):
    assert remove_shared_windows(table([], DOCS_SCHEMA)).collect() == []


def test_matches_reference_sql_on_sample_corpus(spark, county):
    assert_same_rows(
        doubling_substring_dedup(spark, county),
        run_corpus_sql(county, UNSHARED_WORDS_SQL),
    )
