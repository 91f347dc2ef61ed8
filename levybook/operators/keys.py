"""Join, filter and deduplication operators that handle duplicate, null and heavily skewed keys."""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of 64-bit words used by `bloom_filter_by_key`, which bounds the broadcast size.
BLOOM_FILTER_WORDS = 1 << 21


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup` so that adaptive query execution (AQE) can split a hot key across tasks.

    The join is null-safe; filter null keys out of the lookup if they must not match. The join keys must have the
    same types on both sides. If `df` is cheap to read twice, prefer `skew.salted_join`.

    AQE splits a hot key only if both sides of the join come directly from a shuffle. A plain join that follows
    an aggregation or another join on the same key reuses that shuffle and is never split. Adding a seeded hash
    to the join condition forces dedicated shuffles, regardless of the surrounding plan.
    """
    if _get_column_types(df, keys) != _get_column_types(lookup, keys):
        raise TypeError(
            f"the keys {list(keys)} have different types in the rows and in the lookup"
        )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    seed = zlib.crc32(" ".join(lookup.columns).encode())
    left_keys, right_keys = (
        [f"`{name}`" for name in names] for names in (key_aliases, key_aliases.values())
    )
    hash_condition = f"xxhash64({seed}, {', '.join(left_keys)}) = xxhash64({seed}, {', '.join(right_keys)})"
    join_condition = " AND ".join(
        [
            hash_condition,
            *(f"{left} <=> {right}" for left, right in zip(left_keys, right_keys)),
        ]
    )
    return df.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def anti_join_by_key(
    df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `exclude_df`, using null-safe equality."""
    return join_lookup(df, exclude_df, keys, "anti")


def bloom_filter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    Each key sets two bits in one word of a Bloom filter, and only non-zero words are broadcast. The false positive
    rate is about 3% for up to roughly ten million keys. There are no false negatives at any size.
    """
    word_index = f"pmod(xxhash64(`{key}`), {BLOOM_FILTER_WORDS})"
    bitmask = f"(shiftleft(1L, hash(`{key}`) & 63) | shiftleft(1L, shiftright(hash(`{key}`), 6) & 63))"
    bloom_filter = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND _bits & {bitmask} = {bitmask}"),
        "semi",
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, with the `columns` of its latest row by `order`.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    latest = F.max_by(
        F.struct(*columns), F.struct(*order) if len(order) > 1 else order[0]
    )
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows per key by `order`, with a 1-based row number in `place`.

    For counts up to 1,000, Spark applies the limit in every task before the shuffle as well as after it.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def drop_ambiguous_keys(
    df: DataFrame, key: str, value_col: str, distinct_values: bool = False
) -> DataFrame:
    """Drop every key that has multiple rows, so joining to the key-value table cannot fan out.

    With `distinct_values`, exact duplicates count as one row. A null key matches nothing in a join and is never
    ambiguous: it keeps one row per value.
    """
    pairs = df.select(key, value_col).distinct() if distinct_values else df
    null_key_value = F.when(F.col(key).isNull(), F.col(value_col)).alias("_unkeyed")
    grouped = pairs.groupBy(key, null_key_value).agg(
        F.count("*").alias("_rows"), F.max(value_col).alias(value_col)
    )
    return grouped.filter((F.col("_rows") == 1) | F.col(key).isNull()).select(
        key, value_col
    )


def _get_column_types(df: DataFrame, columns: Sequence[str]) -> list[str]:
    types = {name.lower(): dtype for name, dtype in df.dtypes}
    return [types[name.lower()] for name in columns]
