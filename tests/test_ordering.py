"""Tests for ordered scans and quantiles over groups that span many partitions, checked against sorted lists."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from levybook.operators.ordering import (
    RANGE_PARTITION_COLUMN,
    exact_quantiles,
    ordered_scan,
    assign_range_partitions,
)
from tests.helpers import assert_same_rows, group_by_key

pytestmark = pytest.mark.usefixtures("many_tasks")


def generate_skewed_keys(rng, count):
    return rng.choices(["hot", None, "", *"abcdefghij"], [20, 8, *[1] * 11], k=count)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_lags_and_leads_span_partitions(table, keys):
    rng = random.Random(2)
    rows = [
        (key, position, rng.randrange(-5, 50))
        for position, key in enumerate(generate_skewed_keys(rng, 400))
    ]
    expected = []
    for group in group_by_key((row[0] if keys else None, row) for row in rows).values():
        values = [row[2] for row in group]
        scan = zip(group, accumulate(values), [None, *values], [*values[1:], None])
        expected += [
            (*row, running_total, sum(values), lag, lead)
            for row, running_total, lag, lead in scan
        ]
    rng.shuffle(rows)
    values = table(rows, "key string, at int, x bigint")
    result_df = ordered_scan(values, keys, ["at"], sums=["x"], lags=["x"], leads=["x"])
    assert_same_rows(result_df, expected)


def test_single_group_is_distributed_across_partitions(spark):
    partitioned_df = assign_range_partitions(
        spark.range(8000).withColumn("key", F.lit("hot")), ["key", "id"]
    )
    assert (
        max(
            row["count"]
            for row in partitioned_df.groupBy(RANGE_PARTITION_COLUMN).count().collect()
        )
        < 2000
    )


def test_quantiles_are_exact_with_ties_nulls_and_single_rows(table):
    rng = random.Random(3)
    rows = [
        (key, rng.choice([None, 1.0, 1.0, rng.uniform(-9, 9), 1e300]))
        for key in generate_skewed_keys(rng, 600)
    ]
    rows += [("single", 2.5), ("pair", 1.0), ("pair", 2.0), ("only null", None)]
    quantiles = {"lowest": 0.0, "tenth": 0.1, "median": 0.5, "q3": 0.75, "highest": 1.0}
    groups = group_by_key(row for row in rows if row[1] is not None)
    expected = [
        (key, len(x), *np.quantile(x, list(quantiles.values())).tolist())
        for key, x in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(table(rows, "key string, x double"), ["key"], "x", quantiles),
        expected,
    )
