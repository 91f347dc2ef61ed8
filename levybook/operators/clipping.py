"""Sigma clipping: per-group means after iterative outlier removal."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from levybook.operators.skew import broadcast_or_salted_join
from levybook.runtime import materialize, materialize_and_count

# Keep values exactly at the threshold, regardless of floating-point rounding.
TOLERANCE_FACTOR = 1 + 1e-12


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float = 3.0
) -> DataFrame:
    """Drop values more than `sigmas` population standard deviations from their group's mean until convergence.

    Returns each group's `row_count`, the number of `passes` that dropped values, and the `kept_count`, `mean` and
    `highest` of the remaining values.

    A group's retained values always form an interval, so its bounds are the only state a pass needs. Each pass
    processes all unconverged groups in one aggregation, which shuffles no raw values.
    """
    if sigmas < 1:
        raise ValueError("less than one deviation could discard all values")
    threshold = f"{sigmas * TOLERANCE_FACTOR}D * deviation"
    has_outliers = F.expr(
        f"lowest < highest AND greatest(mean - lowest, highest - mean) > {threshold}"
    )
    values = materialize(
        df.select(*keys, F.col(value_col).cast("double").alias("value")).dropna(
            subset="value"
        )
    )

    initial_stats = _aggregate_group_stats(values.groupBy(*keys)).selectExpr(
        "*", "kept_count AS row_count", "0 AS passes"
    )
    stats, unconverged_count = materialize_and_count(initial_stats, has_outliers)
    stats_by_pass = [stats]
    while unconverged_count:
        remaining = broadcast_or_salted_join(
            values, stats.filter(has_outliers), unconverged_count, keys, "inner"
        )
        inliers = remaining.filter(
            f"value >= lowest AND value <= highest AND abs(value - mean) <= {threshold}"
        )
        next_stats = _aggregate_group_stats(
            inliers.groupBy(*keys, "row_count", (F.col("passes") + 1).alias("passes"))
        )
        stats, unconverged_count = materialize_and_count(next_stats, has_outliers)
        stats_by_pass.append(stats)
    converged = reduce(DataFrame.unionByName, stats_by_pass).filter(~has_outliers)
    return converged.select(
        *keys, "row_count", "passes", "kept_count", "mean", "highest"
    )


def _aggregate_group_stats(groups: GroupedData) -> DataFrame:
    return groups.agg(
        F.count("*").alias("kept_count"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("deviation"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
