"""Running totals, lag/lead values and exact quantiles within groups of any size.

A Spark window sends a whole group to one task, and `percentile` holds a whole group in memory. These operators
split the rows into evenly sized range partitions instead. Windows run within a partition, and the few groups
that cross a partition boundary are corrected with aggregates from their other partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.operators.keys import join_lookup
from levybook.runtime import materialize

RANGE_PARTITION_COLUMN = "_slice"


def assign_range_partitions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows by `order` and add the partition ID as RANGE_PARTITION_COLUMN.

    The boundaries are sampled, so the result is materialized to give every later pass the same partitions.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(
            RANGE_PARTITION_COLUMN, F.spark_partition_id()
        )
    )


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    lags: Sequence[str] = (),
    leads: Sequence[str] = (),
) -> DataFrame:
    """Compute window functions per group of `keys` in ascending `order`, which must be unique within a group.

    For each listed column x, which must not contain nulls, this adds
      - in `sums`: `running_x` up to and including the current row, and the group total `total_x`;
      - in `lags`: `previous_x`, null in the group's first row;
      - in `leads`: `next_x`, null in the group's last row.
    """
    partitioned = assign_range_partitions(df, [*keys, *order])
    partition_clause = f"PARTITION BY {_listed([RANGE_PARTITION_COLUMN, *keys])}"
    window = f"{partition_clause} ORDER BY {_listed(order)}"
    window_exprs = [
        *(
            f"sum({x}) OVER ({window} ROWS UNBOUNDED PRECEDING) + nvl(_before_{x}, 0) AS running_{x}"
            for x in sums
        ),
        *(
            f"nvl(_total_{x}, sum({x}) OVER ({window} {_UNBOUNDED_FRAME})) AS total_{x}"
            for x in sums
        ),
        *(
            f"nvl(lag({x}) OVER ({window}), _previous_{x}) AS previous_{x}"
            for x in lags
        ),
        *(f"nvl(lead({x}) OVER ({window}), _next_{x}) AS next_{x}" for x in leads),
    ]
    # Only a partition's first and last group can cross its boundaries, so it has at most two carry rows to broadcast.
    carries = F.broadcast(
        _compute_partition_carries(partitioned, keys, order, sums, lags, leads)
    )
    return join_lookup(
        partitioned, carries, [RANGE_PARTITION_COLUMN, *keys]
    ).selectExpr(*map(_quote_identifier, df.columns), *window_exprs)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with `row_count` and a quantile of `value_col` for each name in `probabilities`.

    The quantile for p lies at position p*(n-1) of the n ascending non-null values, interpolated linearly.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    cumulative_counts = ordered_scan(value_counts, keys, [value_col], sums=["copies"])

    def value_at_sql(position: str) -> str:
        return f"max(if(running_copies - copies <= {position} AND {position} < running_copies, `{value_col}`, NULL))"

    def quantile_sql(probability: float) -> str:
        position = f"{probability}D * (total_copies - 1)"
        lower = value_at_sql(f"floor({position})")
        upper = value_at_sql(f"ceil({position})")
        return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * max({position} % 1))"

    return cumulative_counts.groupBy(*keys).agg(
        F.max("total_copies").alias("row_count"),
        *(
            F.expr(quantile_sql(probability)).alias(name)
            for name, probability in probabilities.items()
        ),
    )


_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _compute_partition_carries(
    partitioned: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str],
    lags: Sequence[str],
    leads: Sequence[str],
) -> DataFrame:
    """Return the prefix sums, group totals and boundary lag/lead values for each partition of a split group."""
    sort_key = f"struct({_listed(order)})"
    agg_exprs = [
        *(f"sum({x}) AS _sum_{x}" for x in sums),
        *(f"max_by({x}, {sort_key}) AS _last_{x}" for x in lags),
        *(f"min_by({x}, {sort_key}) AS _first_{x}" for x in leads),
    ]
    window = (
        f"PARTITION BY {_listed(keys)} ORDER BY {RANGE_PARTITION_COLUMN}"
        if keys
        else f"ORDER BY {RANGE_PARTITION_COLUMN}"
    )
    return (
        partitioned.groupBy(RANGE_PARTITION_COLUMN, *keys)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            RANGE_PARTITION_COLUMN,
            *map(_quote_identifier, keys),
            f"count(*) OVER ({window} {_UNBOUNDED_FRAME}) AS _slices",
            *(
                f"sum(_sum_{x}) OVER ({window} {_PRECEDING_FRAME}) AS _before_{x}"
                for x in sums
            ),
            *(
                f"sum(_sum_{x}) OVER ({window} {_UNBOUNDED_FRAME}) AS _total_{x}"
                for x in sums
            ),
            *(f"lag(_last_{x}) OVER ({window}) AS _previous_{x}" for x in lags),
            *(f"lead(_first_{x}) OVER ({window}) AS _next_{x}" for x in leads),
        )
        .filter("_slices > 1")
    )


def _quote_identifier(name: str) -> str:
    return f"`{name}`"


def _listed(names: Sequence[str]) -> str:
    return ", ".join(map(_quote_identifier, names))
