"""Identify documents whose ids may be null or duplicated, and join operator results back to their rows.

Operators work on narrow rows identified by a composite document key: `id`, which is `doc_id` with nulls sorting last,
and `tag`, a hash of `doc_id` and `text`. Rows that match on both are duplicates of the same document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levybook.llm.batches import unique_column_name
from levybook.operators.keys import join_lookup

DOC_KEY_COLUMNS = ["id", "tag"]
DOC_KEY_SCHEMA = "id bigint, tag bigint"
NULL_ID = (1 << 63) - 1


def build_doc_key() -> list[Column]:
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(NULL_ID)).alias("id"),
        F.xxhash64(doc_id, "text").alias("tag"),
    ]


def select_keyed_bytes(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the document key, `text` as UTF-8 bytes, and any extra columns."""
    return docs.select(
        *build_doc_key(), F.col("text").cast("binary").alias("text"), *extra_cols
    )


def join_by_doc_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join `results` (at most one row per document key) as a struct. Return the DataFrame and the struct's name."""
    join_keys = [unique_column_name(docs, f"_{name}") for name in DOC_KEY_COLUMNS]
    struct_name = unique_column_name(docs, "_found")
    lookup = results.select(
        *(F.col(old).alias(new) for old, new in zip(DOC_KEY_COLUMNS, join_keys)),
        F.struct("*").alias(struct_name),
    )
    return (
        join_lookup(
            docs.withColumns(dict(zip(join_keys, build_doc_key()))),
            lookup,
            join_keys,
            how,
        ).drop(*join_keys),
        struct_name,
    )
