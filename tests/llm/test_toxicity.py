"""Tests for fuzzy lexicon matching, context scoring and model training. All insults and sentences are synthetic."""

import random
import zlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from levybook.llm.fuzzy_lexicon import MAX_TERM_LETTERS, Trie, allowed_edits
from levybook.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from levybook.llm.toxicity_training import (
    fit_toxicity,
    lexicon_toxicity,
    read_training_labels,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_clashing_columns_preserved,
    make_edge_case_documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.test_matching import edit_distance

LABELS_SCHEMA = "doc_id bigint, toxic int"
MODEL = ToxicityModel.of_terms(["dolt", "nitwit", "nincompoop"], harmless=["nitwig"])


def score_texts(table, model, texts):
    return [
        row.toxicity.score
        for row in score_toxicity(table(enumerate(texts), DOCS_SCHEMA), model)
        .sort("doc_id")
        .collect()
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11), unique=True),
    st.randoms(use_true_random=False),
)
def test_trie_finds_nearest_term_by_edit_distance(terms, rng):
    terms = [*terms, "a" * MAX_TERM_LETTERS]
    words = ["", "😀", *terms]
    for _ in range(60):
        letters = list(rng.choice(words))
        pos = rng.randrange(len(letters) + 1)
        letters[pos : pos + rng.randrange(2)] = rng.choice(["", "a", "é", "z"])
        words.append("".join(letters))

    def find_nearest_term(word):
        distances = (
            (edit_distance(word, term), term_id) for term_id, term in enumerate(terms)
        )
        return min(
            (
                pair
                for pair in distances
                if pair[0] <= allowed_edits(len(terms[pair[1]]))
            ),
            default=(0, -1),
        )

    term_ids, edit_counts = Trie.of_terms(terms).nearest(pa.array(words))
    assert list(zip(edit_counts, term_ids)) == [
        find_nearest_term(word) for word in words
    ]


def test_detects_misspelled_and_obfuscated_terms(table):
    toxic_texts = [
        "what a DOLT!",
        "such a nitwt",
        "n1tw!t",
        "niiiiitwit",
        "well,dolt",
        "you ninkompoop",
    ]
    assert min(score_texts(table, MODEL, toxic_texts)) >= TOXICITY_THRESHOLD
    assert (
        0.4
        < score_texts(table, MODEL, ["two edits make a nincumpop doubtful"])[0]
        < TOXICITY_THRESHOLD
    )
    assert (
        max(
            score_texts(
                table, MODEL, ["a bolt", "the nitwig", "knit with me", "adolthood"]
            )
        )
        < 0.1
    )


def test_quoted_terms_score_lower_than_direct_abuse(table):
    abusive_texts = [
        "you nitwit",
        'the "expert" is a nitwit and no "genius"',
        'a "stray mark and a nitwit',
        "nitwit",
    ]
    quoted_texts = [
        'the sign read "no nitwit allowed" in red',
        "the word “nitwit” is rude",
        "they wrote «nitwit» there",
    ]
    scores = score_texts(table, MODEL, abusive_texts + quoted_texts)
    assert (
        min(scores[: len(abusive_texts)]) >= TOXICITY_THRESHOLD
        and max(scores[len(abusive_texts) :]) < 0.35
    )


def test_keeps_edge_case_rows_and_scans_long_text_without_truncation(table):
    rows = make_edge_case_documents(random.Random(1))
    docs = with_clashing_columns(
        table([*rows, (1, "calm " * 300_000 + "dolt"), (None, "dolt")], DOCS_SCHEMA)
    )
    non_toxic = drop_toxic(docs, MODEL)
    assert_same_rows(non_toxic.select("doc_id", "text"), rows)
    assert_clashing_columns_preserved(non_toxic)


def test_learns_toxic_terms_without_overfitting_to_near_duplicates(table):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("bcdfgaeiou", k=7)) for _ in range(400)] + [
        "zorblat"
    ]

    def make_text(*extra_words):
        return " ".join(
            rng.sample(
                [*rng.choices(vocabulary, k=30), *extra_words], 30 + len(extra_words)
            )
        )

    duplicated_text = make_text("zorblax", "hapaxword")
    toxic_texts = [
        *(make_text(rng.choice(["zorblax", "quuxnik"])) for _ in range(30)),
        *(f"{duplicated_text} {n}" for n in range(30)),
    ]
    texts = [*toxic_texts, *(make_text() for _ in range(300)), None]
    labels = [
        *((n, int(n < len(toxic_texts))) for n in range(len(texts))),
        (0, 0),
        (70, None),
        (None, 1),
        (9999, 1),
    ]
    model = fit_toxicity(
        with_clashing_columns(table([*enumerate(texts), (0, texts[0])], DOCS_SCHEMA)),
        table(labels, LABELS_SCHEMA),
    )
    assert sorted(model.terms) == ["quuxnik", "zorblax"] and model.harmless == [
        "zorblat"
    ]
    scores = score_texts(
        table,
        model,
        [
            make_text("quuxnik"),
            make_text("zorbIax"),
            make_text("zorblat"),
            make_text("hapaxword"),
        ],
    )
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [
        True,
        True,
        False,
        False,
    ]


def test_handles_empty_inputs(table):
    docs = table([], DOCS_SCHEMA)
    assert (
        drop_toxic(docs, fit_toxicity(docs, table([], LABELS_SCHEMA))).collect() == []
    )
    assert (
        score_texts(
            table,
            fit_toxicity(docs, table([], LABELS_SCHEMA), known_terms=["dolt"]),
            ["dolt"],
        )[0]
        >= TOXICITY_THRESHOLD
    )
    assert score_texts(table, ToxicityModel.of_terms([]), ["dolt"])[0] < 0.1


def test_held_out_precision_and_recall_on_sample_corpus(spark, large_county):
    assert all(
        zlib.crc32(str(row.doc_id).encode()) % 3 != 1
        for row in read_training_labels(spark, large_county).collect()
    )
    labels = dict(read_sample_rows(large_county, "labels", "doc_id", "toxic"))
    rows = lexicon_toxicity(spark, large_county).filter("held_out").collect()
    pairs = [
        (row.predicted, labels[row.doc_id]) for row in rows if row.doc_id in labels
    ]
    true_positives, false_positives, false_negatives = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_positives) >= 0.9
        and true_positives / (true_positives + false_negatives) >= 0.85
    )
