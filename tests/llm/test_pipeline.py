"""Test the pipeline from raw documents to token IDs, using the sample corpus and synthetic edge cases."""

import os
import random
from hashlib import sha256
from pathlib import Path

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from levybook.llm.bpe import TOKENIZER_FILE
from levybook.llm.tables import SCHEMAS, materialize_for_application, read_corpus
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)


def iter_stage_outputs(spark, docs, tables_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_for_application(
            stage(spark, with_clashing_columns(docs), tables_dir), name
        ).rows
        yield docs


def test_each_stage_applies_its_transformation(spark, table, county):
    rng = random.Random(1)
    original = random_text(rng, 200)
    passage = random_text(rng, 60)
    unique_text = random_text(rng, 100)
    injected_texts = [
        original,
        original,
        apply_random_edits(rng, original, 2),
        f"{passage}.{random_text(rng, 100)}",
        f"{passage};{unique_text}",
    ]
    rows = [
        (*row, None, None, None)
        for row in [
            *enumerate(injected_texts, 5000),
            *make_edge_case_documents(rng, first_id=6000),
        ]
    ]
    docs = read_corpus(spark, county, "documents").union(
        table(rows, SCHEMAS["documents"])
    )
    *cleaned_dfs, encoded = iter_stage_outputs(spark, docs, county)
    assert all(df.dtypes == docs.dtypes for df in cleaned_dfs)
    non_toxic, deduped, trimmed, mixed = (
        [row[:2] for row in df.collect()] for df in cleaned_dfs
    )

    labels = dict(read_sample_rows(county, "labels", "doc_id", "toxic"))
    dropped_labels = [
        labels[doc_id] for doc_id in labels.keys() - dict(non_toxic).keys()
    ]
    assert all(dropped_labels) and len(dropped_labels) > 0.6 * sum(labels.values())
    assert [doc_id in dict(deduped) for doc_id in range(5000, 5005)] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert len(trimmed) == len(deduped) and (
        dict(trimmed)[5003],
        dict(trimmed)[5004],
    ) == (injected_texts[3], f";{unique_text}")
    assert (dict(trimmed)[6000], dict(trimmed)[6001]) == (None, "")
    assert (
        set(mixed) < set(trimmed)
        and len(set(mixed)) < len(mixed)
        and all(text for _, text in mixed)
    )
    assert encoded.filter(F.size("ids") == F.col("n_tokens")).count() == len(mixed)


def test_each_stage_handles_empty_input(spark, table, small_county):
    assert [
        df.count()
        for df in iter_stage_outputs(
            spark, table([], SCHEMAS["documents"]), small_county
        )
    ] == [0] * 5


def test_token_ids_and_decoded_hash_match_reference_tokenizer(
    spark, table, small_county
):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    texts = [random_text(random.Random(2), 50), "Ünïcode 😀!", " ", "", None]
    docs = table(
        [(n, text, None, None, None) for n, text in enumerate(texts)],
        SCHEMAS["documents"],
    )
    rows = sorted(corpus_pipeline.encode_tokens(spark, docs, small_county).collect())
    for row, text in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (row.ids, row.decoded_sha256) == (
            ids,
            sha256(decoded.encode()).hexdigest(),
        )


def test_end_to_end_run_produces_token_ids(spark, small_county):
    encoded = corpus_pipeline.run(spark, small_county).collect()
    assert len(encoded) > 100 and all(row.ids for row in encoded)
