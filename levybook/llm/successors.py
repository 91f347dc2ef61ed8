"""Pair each document with the next one by id in a single shuffle, for comparing consecutive versions."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levybook.llm.documents import build_doc_key

SAMPLED_KEYS_PER_PARTITION = 50
# Sort order within a range partition: its first document, the rest, then a copy of the next partition's first.
FIRST, INNER, LOOKAHEAD = range(3)


def with_successor(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `text` and `next_text` by ascending id. The last wraps around to the first.

    Null ids sort last, and texts with the same id are ordered by hash. Duplicate rows are merged into one and counted
    in `copies`. Texts are unchanged, including nulls. Other columns are ignored. Empty input produces empty output.
    """
    keyed_docs = docs.select(F.struct(*build_doc_key()).alias("key"), "doc_id", "text")
    lower_bounds = _sample_range_bounds(keyed_docs)
    bounds_col = F.from_json(
        F.lit(json.dumps(lower_bounds)), "array<struct<id: bigint, tag: bigint>>"
    )
    keyed_docs = keyed_docs.withColumn(
        "slice", _find_range_index(bounds_col, len(lower_bounds), F.col("key"))
    )
    is_boundary = F.col("key") == F.get(bounds_col, "slice")

    # A row with enough duplicates to skew a partition always becomes a boundary, and is aggregated before the shuffle.
    boundary_rows = (
        keyed_docs.filter(is_boundary)
        .groupBy(*keyed_docs.columns)
        .agg(F.count("*").alias("copies"))
    )
    boundary_rows = boundary_rows.withColumn(
        "role", F.explode(F.lit([FIRST, LOOKAHEAD]))
    )
    boundary_rows = boundary_rows.withColumn(
        "slice",
        F.expr(f"pmod(slice - int(role = {LOOKAHEAD}), {max(len(lower_bounds), 1)})"),
    )
    inner_rows = keyed_docs.filter(~is_boundary).withColumns(
        {"copies": F.lit(1), "role": F.lit(INNER)}
    )

    window_spec = Window.partitionBy("slice").orderBy("role", "key.id", "key.tag")
    sort_key = F.struct("role", "key")
    paired = (
        boundary_rows.unionByName(inner_rows)
        .repartitionById(max(len(lower_bounds), 1), "slice")
        .select(
            "doc_id",
            "text",
            F.lead("text").over(window_spec).alias("next_text"),
            F.sum("copies")
            .over(window_spec.rangeBetween(Window.currentRow, Window.currentRow))
            .alias("copies"),
            (F.lead(sort_key).over(window_spec) != sort_key).alias("is_last_copy"),
        )
    )
    return paired.filter("is_last_copy").drop("is_last_copy")


def _sample_range_bounds(keyed_docs: DataFrame) -> list[dict]:
    """Return lower bounds for the shuffle partitions: the minimum key, plus evenly spaced keys from a sorted sample."""
    num_partitions = int(
        keyed_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_sampled = F.rand(0) < num_partitions * SAMPLED_KEYS_PER_PARTITION / max(
        keyed_docs.count(), 1
    )
    keys = keyed_docs.select("key", F.when(is_sampled, F.col("key")).alias("sampled"))
    min_key, sample = keys.agg(F.min("key"), F.collect_list("sampled")).first()
    step = len(sample) // num_partitions + 1
    return (
        [key.asDict() for key in sorted({min_key, *sorted(sample)[step::step]})]
        if min_key
        else []
    )


def _find_range_index(bounds: Column, count: int, key: Column) -> Column:
    """Binary search the sorted bounds for the index of the last one that is less than or equal to `key`."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step) <= key, index + step).otherwise(index)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(count.bit_length() or 1))]),
        F.lit(0),
        advance,
    )
