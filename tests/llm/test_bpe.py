"""Tests for the transducer and for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from levybook.llm.batches import Ragged
from levybook.llm.bpe import (
    TOKENIZER_FILE,
    compile_codec,
    decode,
    encode,
    transducer_bpe,
)
from levybook.llm.transducer import Transducer
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_clashing_columns_preserved,
    make_edge_case_documents,
    read_sample_rows,
    with_clashing_columns,
)

# Edge cases for normalization, pre-tokenization and merging, used to build deliberately garbled text.
FRAGMENTS = [
    *[
        "the",
        "aaaa",
        "ha",
        "'s",
        "'LL",
        "'",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "...",
        "12",
    ],
    *[
        "é",
        "́",
        "ΟΔΟΣ",
        "İ",
        "ǅ",
        "ß",
        "Å",
        "한",
        "하",
        "漢字",
        "😀",
        "²",
        "\U00016e40",
        "\U0001e4d0",
    ],
    *[" ", " ", " ", "\n", "\x0b", "\x1c", "\x85", "\xa0", " ", "​", "﻿", "\x00"],
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab\0", max_size=5), st.lists(st.integers(0, 2), max_size=4)
    ),
    st.lists(st.text("ab\0c")),
)
def test_transducer_matches_only_compiled_entries(entries, extra_words):
    words = [*entries, *extra_words]
    lexicon = Transducer.compile({word.encode(): ids for word, ids in entries.items()})
    is_known, ids = lexicon.look_up(Ragged.of_texts(pa.array(words, pa.string())))
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_list().to_pylist() == [entries.get(word, []) for word in words]


def test_suffixes_with_same_ids_share_states():
    entries = {
        stem + suffix: [stem[0], len(suffix)]
        for stem in (b"a", b"b", b"c")
        for suffix in (b"ing", b"ed")
    }
    # Expected states: initial, after a stem, after each of "i", "in" and "e", after a suffix, and final.
    assert Transducer.compile(entries).state_count == 7


@pytest.mark.parametrize("lexicon_words", [0, 300, 100_000])
def test_encode_and_decode_match_reference_tokenizer(table, library, lexicon_words):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(600)]
    texts += ["a" * 20_001, "".join(rng.choices("abcdefgh", k=5000))]
    rows = [*enumerate(texts), *make_edge_case_documents(rng)]
    docs_df = with_clashing_columns(table(rows, DOCS_SCHEMA))
    codec = compile_codec(docs_df, lexicon_words=lexicon_words)
    decoded_df = decode(encode(docs_df, codec), codec)
    encodings = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encodings
    ]
    assert_same_rows(decoded_df.select("doc_id", "ids", "decoded"), expected)
    assert_clashing_columns_preserved(decoded_df)


def test_codec_compiled_from_empty_table_round_trips_readable_text(table):
    codec = compile_codec(table([], DOCS_SCHEMA))
    assert encode(table([], DOCS_SCHEMA), codec).collect() == []
    text = "the señor's 漢字 unbelievablenesses 😀"
    encoded_df = encode(table([(1, text)], DOCS_SCHEMA), codec)
    assert decode(encoded_df, codec, readable=True).first().decoded == text.replace(
        "'", " '"
    )
    invalid_ids_df = table([[None], [[0, None, -1, 10**6, 1]]], "ids array<int>")
    assert [row.decoded for row in decode(invalid_ids_df, codec).collect()] == [
        "",
        '! "',
    ]


def test_rejects_whitespace_preserving_tokenizer(table):
    with pytest.raises(ValueError):
        compile_codec(
            table([], DOCS_SCHEMA),
            str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
        )


def test_sample_corpus_matches_reference(spark, county, library):
    def compute_digests(text):
        ids = library.encode(text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    rows = read_sample_rows(county, "documents", "doc_id", "text")
    assert_same_rows(
        transducer_bpe(spark, county),
        [(doc_id, *compute_digests(text)) for doc_id, text in rows],
    )
