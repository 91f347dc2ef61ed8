"""Salted joins for skewed keys, such as a county-wide catch-all account.

Adaptive query execution detects skew from shuffle bytes. Near-identical rows compress so well that it can miss
them, and it cannot predict join fan-out. This module detects hot keys by row count instead. A hot key's rows
are distributed over a number of salts proportional to its size, and its rows in the other tables are
replicated to every salt.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook import runtime
from levybook.operators.keys import join_lookup
from levybook.runtime import estimate_size_bytes, materialize_and_count

# Config key and default for the row count at which a key is considered hot.
HOT_ROWS_SETTING = "spark.levybook.hotKeyRows"
HOT_ROWS = 50_000
# Expected sample size for a key at the threshold, which gives a sampling error of about 5%.
SAMPLED_ROWS_PER_HOT_KEY = 500
# Number of salts for a key at the threshold. Larger keys get proportionally more.
SALTS_AT_THRESHOLD = 10
# This many salts per shuffle partition spread a key evenly; more would only increase replication.
MAX_SALTS_PER_PARTITION = 4
# Tables smaller than the hot key threshold times this size are fast even in one task, so they skip skew detection.
TYPICAL_ROW_BYTES = 40
SALT = "_salt"
SALTS = "_salts"
DEALT_IN = "_dealt_in"


class JoinSide(NamedTuple):
    """A table to join.

    `repeats` means it may have duplicate keys. It is then sampled for hot keys, so it should be cheap to read twice.
    """

    table: DataFrame
    how: Literal["inner", "left"]
    repeats: bool = True


class HotKeys(NamedTuple):
    """One row per hot key, with its salt count (SALTS) and the index of the table where it is largest (DEALT_IN)."""

    table: DataFrame
    key_count: int


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like `join_lookup`, but salt the hot keys of `df`. `lookup` should have few rows per key.

    Detecting hot keys takes an extra pass over the key columns, so `df` should be a scan or a materialized table.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    hot_keys = find_hot_keys([df], keys)
    return (
        _join_with_salts(df, lookup, keys, how, hot_keys)
        if hot_keys
        else join_lookup(df, lookup, keys, how)
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    lookup_row_count: int,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Broadcast-join a narrow `lookup` if its row count is small enough; otherwise use `salted_join`."""
    if lookup_row_count <= runtime.MAX_BROADCAST_ROWS:
        return join_lookup(df, F.broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, how)


def salted_join_all(
    df: DataFrame, key: str, *sides: JoinSide, hot_rows: int | None = None
) -> DataFrame:
    """Join several tables on one key, shuffling each once and handling skew in any of them.

    A hot key is salted in the table where it has the most rows and replicated in the others. Null keys never
    match. For many-to-many joins, `hot_rows` can lower the session's hot key threshold.
    """
    sides = [
        side._replace(table=side.table.filter(F.col(key).isNotNull())) for side in sides
    ]
    hot_keys = find_hot_keys(
        [df, *(side.table if side.repeats else None for side in sides)], [key], hot_rows
    )
    if not hot_keys:
        return reduce(
            lambda joined, side: joined.join(side.table, key, side.how), sides, df
        )
    joined = _with_salt(df, [key], hot_keys, 0)
    for index, side in enumerate(sides, 1):
        table = (
            _with_salt(side.table, [key], hot_keys, index)
            .drop(DEALT_IN)
            .withColumn("_matched", F.lit(True))
        )
        # Force a sort-merge join: if the salted rows were broadcast, one task would again produce all their matches.
        joined = joined.join(table.hint("merge"), [key, SALT], side.how)
        # Drop unmatched replicas: a key salted in this table does have matches, but not necessarily for every salt.
        joined = joined.filter(
            F.col("_matched") | ~F.col(DEALT_IN).eqNullSafe(index)
        ).drop("_matched")
    return joined.drop(SALT, DEALT_IN)


def find_hot_keys(
    tables: Sequence[DataFrame | None], keys: Sequence[str], hot_rows: int | None = None
) -> HotKeys | None:
    """Return the keys that are hot in any table, or None if there are none. None entries in `tables` are skipped.

    Counts are estimated from a sample, which affects only performance, not join results.
    """
    conf = tables[0].sparkSession.conf
    hot_rows = min(
        hot_rows or float("inf"), int(conf.get(HOT_ROWS_SETTING, str(HOT_ROWS)))
    )
    fraction = min(SAMPLED_ROWS_PER_HOT_KEY / hot_rows, 1.0)
    samples = [
        table.sample(fraction, seed=0).select(*keys, F.lit(index).alias(DEALT_IN))
        for index, table in enumerate(tables)
        if table is not None
        and estimate_size_bytes(table) >= hot_rows * TYPICAL_ROW_BYTES
    ]
    if not samples:
        return None
    threshold_ratio = (F.count("*") / (hot_rows * fraction)).alias("_heat")
    counts = (
        reduce(DataFrame.union, samples)
        .groupBy(*keys, DEALT_IN)
        .agg(threshold_ratio)
        .filter("_heat >= 1")
    )
    max_salts = MAX_SALTS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    salt_count = F.least(
        F.ceil(F.max("_heat") * SALTS_AT_THRESHOLD), F.lit(max_salts)
    ).cast("int")
    table, key_count = materialize_and_count(
        counts.groupBy(*keys).agg(
            salt_count.alias(SALTS), F.max_by(DEALT_IN, "_heat").alias(DEALT_IN)
        )
    )
    return HotKeys(table, key_count) if key_count else None


def _join_with_salts(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, hot_keys: HotKeys
) -> DataFrame:
    salted, replicated = (
        _with_salt(table, keys, hot_keys, index).drop(DEALT_IN)
        for index, table in enumerate([df, lookup])
    )
    return join_lookup(salted, replicated, [*keys, SALT], how).drop(SALT)


def _with_salt(
    table: DataFrame, keys: Sequence[str], hot_keys: HotKeys, table_index: int
) -> DataFrame:
    """Assign a row one salt if this table is its key's skewed side; otherwise replicate it to all the key's salts."""
    # The partition ID spreads out exact duplicates. Unlike a random salt, this is deterministic across task retries.
    hashed = table.withColumn(SALT, F.hash(F.spark_partition_id(), F.struct("*")))
    single_salt = f"array(pmod({SALT}, {SALTS}))"
    all_salts = f"sequence(0, nvl({SALTS}, 1) - 1)"
    salt = F.explode(
        F.expr(f"if({DEALT_IN} = {table_index}, {single_salt}, {all_salts})")
    )
    return _with_hot_keys(hashed, keys, hot_keys).withColumn(SALT, salt).drop(SALTS)


def _with_hot_keys(
    table: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Join the hot key metadata. If there are too many keys to broadcast, salt this join on the hottest ones."""
    limit = runtime.MAX_BROADCAST_ROWS
    if hot_keys.key_count <= limit:
        return join_lookup(table, F.broadcast(hot_keys.table), keys)
    hottest_keys = HotKeys(
        hot_keys.table.orderBy(F.desc(SALTS), *keys)
        .limit(limit)
        .withColumn(DEALT_IN, F.lit(0)),
        limit,
    )
    metadata = hot_keys.table.select(
        *keys, F.struct(SALTS, DEALT_IN).alias("_hot")
    ).hint("merge")
    joined = _join_with_salts(
        table.withColumnRenamed(SALT, "_drawn"), metadata, keys, "left", hottest_keys
    )
    return joined.withColumnRenamed("_drawn", SALT).select("*", "_hot.*").drop("_hot")
