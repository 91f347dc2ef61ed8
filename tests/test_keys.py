"""Tests for joins and aggregations on duplicate, null and skewed keys."""

import random

import pytest
from pyspark.sql import functions as F

from levybook.operators.keys import (
    join_lookup,
    drop_ambiguous_keys,
    top_n_per_key,
    latest_per_key,
    anti_join_by_key,
)
from levybook.operators.ranges import Range, join_range_labels
from levybook.operators.skew import (
    HOT_ROWS_SETTING,
    SALTS,
    JoinSide,
    find_hot_keys,
    salted_join,
    salted_join_all,
)
from levybook.runtime import materialize
from tests.helpers import assert_same_rows, get_final_plan

ROWS = (
    [("hot", 0)] * 30
    + [("hot", n) for n in range(30)]
    + [(None, 1)] * 20
    + [("a", 1), ("b", 2), ("", 3)]
)
LOOKUP = [("hot", "x"), ("hot", "y"), (None, "z"), ("a", "w"), ("unused", "v")]


def expected_join_rows(how):
    matches = {row: [label for key, label in LOOKUP if key == row[0]] for row in ROWS}
    if how in ("semi", "anti"):
        return [row for row in ROWS if bool(matches[row]) == (how == "semi")]
    return [
        (*row, label)
        for row in ROWS
        for label in matches[row] or [None] * (how == "left")
    ]


def count_rows_per_partition(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.fixture
def one_third_hot(spark):
    """Return 90,000 rows, every third one an exact duplicate with key -1, and a lookup table covering all keys."""
    skewed_df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    return materialize(skewed_df), spark.range(-1, 90_000).selectExpr(
        "id AS key", "id * 2 AS double"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_joins_are_null_safe_and_preserve_duplicates(table, configure, many_tasks, how):
    configure({HOT_ROWS_SETTING: "10"})
    df = table(ROWS, "key string, n int")
    lookup_df = table(LOOKUP, "key string, label string")
    assert {row.key for row in find_hot_keys([df], ["key"]).table.collect()} == {
        "hot",
        None,
    }
    assert_same_rows(join_lookup(df, lookup_df, ["key"], how), expected_join_rows(how))
    assert_same_rows(salted_join(df, lookup_df, "key", how), expected_join_rows(how))


@pytest.mark.parametrize("hot_rows", [4, 1000])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_multiway_salted_join_handles_hot_keys_in_any_table(
    table, configure, many_tasks, how, hot_rows
):
    configure({HOT_ROWS_SETTING: str(hot_rows)})
    counts_by_key = {
        "first": (20, 2, 0),
        "second": (2, 20, 1),
        "third": (2, 0, 20),
        "all": (5, 7, 6),
        "alone": (0, 0, 9),
        "cold": (1, 1, 1),
        None: (5, 5, 5),
    }
    first_df, second_df, third_df = (
        table(
            [
                (key, n)
                for key, counts in counts_by_key.items()
                for n in range(counts[index])
            ],
            f"key string, n{index} int",
        )
        for index in range(3)
    )
    expected_df = first_df.join(second_df, "key", how).join(third_df, "key", "left")
    assert_same_rows(
        salted_join_all(
            first_df, "key", JoinSide(second_df, how), JoinSide(third_df, "left")
        ),
        expected_df,
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_right_side_hot_key_is_salted_without_extra_shuffles(
    configure, many_tasks, one_third_hot, how
):
    configure({HOT_ROWS_SETTING: "5000", "spark.sql.shuffle.partitions": "32"})
    skewed_df, uniform_df = one_third_hot
    result_df = salted_join_all(
        uniform_df,
        "key",
        JoinSide(skewed_df, how),
        JoinSide(uniform_df.toDF("key", "again"), "left", repeats=False),
    )
    partition_sizes = count_rows_per_partition(result_df)
    assert (
        sum(partition_sizes) == 90_000 + 30_000 * (how == "left")
        and max(partition_sizes) < 12_000
    )
    assert get_final_plan(result_df).count("ShuffleQueryStage") == 3


@pytest.mark.parametrize("broadcast_rows", [200_000, 100])
def test_salting_distributes_every_hot_key_across_partitions(
    spark, configure, many_tasks, monkeypatch, broadcast_rows
):
    configure({HOT_ROWS_SETTING: "20"})
    monkeypatch.setattr("levybook.runtime.MAX_BROADCAST_ROWS", broadcast_rows)
    df = spark.range(1500 * 40).selectExpr("id % 1500 AS key", "id")
    joined_df = salted_join(
        df, spark.range(1500).selectExpr("id AS key", "-id AS negated"), "key"
    )
    with_partition_df = joined_df.filter("negated = -key").withColumn(
        "task", F.spark_partition_id()
    )
    key_stats = (
        with_partition_df.groupBy("key")
        .agg(F.count_distinct("task"), F.count("*"))
        .collect()
    )
    assert len(key_stats) == 1500 and all(
        partition_count > 1 and row_count == 40
        for _, partition_count, row_count in key_stats
    )


@pytest.mark.parametrize("partitions", [50, 2000])
def test_salt_count_depends_on_key_frequency_not_partition_count(
    spark, configure, partitions
):
    configure(
        {HOT_ROWS_SETTING: "100", "spark.sql.shuffle.partitions": str(partitions)}
    )
    df = spark.range(2000).selectExpr(
        "CASE WHEN id < 100 THEN -1 WHEN id < 900 THEN -2 ELSE id END AS key"
    )
    assert_same_rows(
        find_hot_keys([df], ["key"]).table.select("key", SALTS), [(-1, 10), (-2, 80)]
    )


def test_rejects_mismatched_join_key_types(table):
    with pytest.raises(TypeError):
        join_lookup(table([[1]], "key int"), table([[1]], "key bigint"), ["key"])


def test_salting_distributes_exact_duplicates_across_partitions(
    configure, many_tasks, one_third_hot
):
    configure({HOT_ROWS_SETTING: "5000", "spark.sql.shuffle.partitions": "32"})
    assert max(count_rows_per_partition(join_lookup(*one_third_hot, ["key"]))) > 30_000
    partition_sizes = count_rows_per_partition(salted_join(*one_third_hot, "key"))
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 10_000


def test_salted_rows_stay_distributed_below_broadcast_threshold(
    spark, configure, one_third_hot
):
    configure(
        {
            HOT_ROWS_SETTING: "5000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    large_lookup_df = spark.range(-1, 2_000_000).toDF("key")
    partition_sizes = count_rows_per_partition(
        salted_join_all(one_third_hot[0], "key", JoinSide(large_lookup_df, "inner"))
    )
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 30_000


def test_aqe_splits_skewed_join_between_aggregations_on_join_key(
    configure, many_tasks, one_third_hot
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = one_third_hot[0].withColumn(
        "payload", F.sha1(F.monotonically_increasing_id().cast("string"))
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    aggregated_df = joined_df.groupBy("key").agg(F.max("payload"), F.max("count"))
    assert "skew=true" in get_final_plan(aggregated_df)


def test_hot_key_detection_skips_small_tables(table):
    assert find_hot_keys([table(ROWS, "key string, n int")], ["key"]) is None


def test_anti_join_is_null_safe(table):
    unmatched_df = anti_join_by_key(
        table([["a"], ["b"], [None]], "key string"),
        table([["a"], [None]], "key string"),
        ["key"],
    )
    assert unmatched_df.collect() == [("b",)]


def test_latest_per_key_keeps_latest_value_even_if_null(table):
    versions = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tie"),
        ("a", 2, 2, None),
        (None, 1, 1, "x"),
    ]
    df = table(versions, "k string, t int, id int, v string")
    assert_same_rows(
        latest_per_key(df, ["k"], ["t", "id"], ["v"]), [("a", None), (None, "x")]
    )


def test_top_n_per_key_applies_limit_before_shuffle(table):
    top_df = top_n_per_key(
        table(set(ROWS), "key string, n int"), ["key"], [F.desc("n")], 2
    )
    assert_same_rows(
        top_df.filter("key = 'hot' OR key IS NULL"),
        [("hot", 29, 1), ("hot", 28, 2), (None, 1, 1)],
    )
    assert "Partial" in get_final_plan(top_df)


@pytest.mark.parametrize(
    "distinct_values, repeated", [(False, []), (True, [("repeat", "1")])]
)
def test_ambiguous_keys_are_dropped(table, distinct_values, repeated):
    unambiguous_rows = [
        ("one", "1"),
        ("one ", "2"),
        ("empty", None),
        (None, "1"),
        (None, None),
    ]
    rows = [
        *unambiguous_rows,
        (None, "1"),
        ("border", "1"),
        ("border", None),
        ("repeat", "1"),
        ("repeat", "1"),
    ]
    result_df = drop_ambiguous_keys(
        table(rows, "key string, value string"), "key", "value", distinct_values
    )
    assert_same_rows(result_df, unambiguous_rows + repeated)


@pytest.mark.parametrize("span", [20, 10_000, 2**31])
def test_range_join_uses_first_matching_range(table, span):
    rng = random.Random(span)
    ranges = [
        Range(*sorted(rng.randrange(-span, span) for _ in "lh"), f"label {n} ")
        for n in range(12)
    ]
    schemes = {"all": [Range(5, 4, "empty"), *ranges], "few": ranges[-2:], "none": []}
    codes = [
        None,
        -(2**63),
        2**63 - 1,
        *(
            bound + offset
            for entry in ranges
            for bound in entry[:2]
            for offset in (-1, 0, 1)
        ),
    ]

    def find_label(scheme, code):
        return next(
            (
                entry.label
                for entry in scheme
                if code is not None and entry.low <= code <= entry.high
            ),
            None,
        )

    labelled_df = join_range_labels(
        table([[code] for code in codes], "code bigint"), F.col("code"), schemes
    )
    assert_same_rows(
        labelled_df,
        [
            (code, *(find_label(scheme, code) for scheme in schemes.values()))
            for code in codes
        ],
    )
