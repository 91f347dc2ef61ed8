"""Turn raw documents into token IDs for training: filter, deduplicate, mix and encode.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes the session, the previous stage's output, and the corpus tables directory. All stages read texts without
truncation, pass through a null `lang` or `n_chars`, drop extra columns regardless of name, and return an empty DataFrame
for empty input. See each stage's docstring for other edge cases.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.llm.bpe import compile_codec, decode, encode
from levybook.llm.jaccard import drop_near_duplicates
from levybook.llm.mixing import mix_sources
from levybook.llm.suffix_dedup import remove_repeated_bytes
from levybook.llm.tables import materialize_for_application, read_corpus, workspace
from levybook.llm.toxicity import drop_toxic
from levybook.llm.toxicity_training import fit_toxicity, read_training_labels
from levybook.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop the documents it flags.

    Scores depend only on the text, so duplicate rows get the same result. Null or empty text scores as having no matches.
    """
    return drop_toxic(
        docs.select(*COLUMNS),
        fit_toxicity(docs, read_training_labels(spark, tables_dir)),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% Jaccard similarity on 5-word shingles).

    Null IDs sort last, and duplicate rows collapse to one. Null and blank texts are never clustered and are all kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier. Documents left with empty text are kept.

    Null text stays null, null IDs sort last, and duplicate rows get the same result.
    """
    deduplicated = remove_repeated_bytes(docs.select(*COLUMNS))
    updated_length = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(
        F.col("n_chars")
    )
    return deduplicated.withColumns(
        {"text": F.col("kept_text"), "n_chars": updated_length}
    ).select(*COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Resample the sources with weights 1, 2, 3 assigned round-robin. A document appears each time it is sampled.

    Null counts as its own source. Null and blank texts are never sampled, and duplicate rows are sampled together.
    """
    return mix_sources(docs.select(*COLUMNS))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text with its token `ids` and the SHA-256 of the decoded text.

    Null or blank text yields no tokens and decodes to an empty string. Duplicate rows are preserved.
    """
    codec = compile_codec(docs)
    return decode(encode(docs, codec), codec).select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    docs = read_corpus(spark, tables_dir, "documents")
    with workspace(spark, "corpus") as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, tables_dir)).rows
        return materialize_for_application(
            final_stage(spark, docs, tables_dir), final_stage_name
        ).rows


if __name__ == "__main__":
    tables_dir, output = sys.argv[1:]
    run(build_session(), tables_dir).write.parquet(output)
