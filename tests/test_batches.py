"""Tests for incremental table writes with retried and partially failed batches."""

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from levybook.plans.tax_table import upsert_crawl, initialize_tax_table, open_tax_table
from levybook.sources.batches import AppendTable, KeyedTable, PartitionedTable
from tests.builders import bill_pages, scraped_taxes
from tests.helpers import assert_same_rows

SCHEMA = "key int, value string"


def test_retried_batch_overwrites_previous_attempt(spark, table, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert append_table.read().collect() == []
    for batch_id, value in [(9, "a"), (10, "lost"), (10, "b")]:
        append_table.write(table([(1, value)], SCHEMA), batch_id)
    assert_same_rows(append_table.read(), [(1, "a"), (1, "b")])
    assert_same_rows(append_table.read(before=10), [(1, "a")])


def test_upserts_match_reference_dict_across_snapshots(spark, table, tmp_path):
    rng, expected = random.Random(9), {}
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=2)
    for batch_id in range(8):
        changes = {
            key: rng.choice([None, f"v{batch_id}"])
            for key in rng.sample(range(12), batch_id % 5)
        }
        assert keyed_table.next_batch_id() == batch_id
        keyed_table.upsert(table(changes.items(), SCHEMA), batch_id)
        assert dict(keyed_table.read(before=batch_id).collect()) == expected
        expected |= changes
    assert_same_rows(keyed_table.read(), expected.items())
    assert len(list(tmp_path.glob("snapshots/batch=*"))) == 3


def test_uncommitted_batch_leaves_table_unchanged(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    keyed_table.upsert(table([(1, "kept")], SCHEMA), 0)
    failing_expr = F.when(F.col("id") < 7, "new").otherwise(F.raise_error("stopped"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        keyed_table.upsert(
            spark.range(8).select(
                F.col("id").cast("int").alias("key"), failing_expr.alias("value")
            ),
            1,
        )
    table([(1, "unfinished")], SCHEMA).write.parquet(f"{tmp_path}/changes/batch=2")
    (tmp_path / "changes/batch=2/_SUCCESS").unlink()
    assert (keyed_table.read().collect(), keyed_table.next_batch_id()) == (
        [(1, "kept")],
        1,
    )


def test_batch_overwrites_only_affected_partitions_and_can_be_retried(
    spark, table, tmp_path
):
    partitioned_table = PartitionedTable(spark, str(tmp_path), SCHEMA, "key DIV 10")
    partitioned_table.merge(
        table([(1, "a"), (11, "b"), (21, "c")], SCHEMA), 0, lambda df: df
    )
    for value in ("lost", "d"):
        partitioned_table.merge(table([(12, value)], SCHEMA), 1, lambda df: df)
    partitioned_table.replace({"2"}, table([], SCHEMA), 2)
    assert_same_rows(partitioned_table.read(), [(1, "a"), (11, "b"), (12, "d")])
    assert len(partitioned_table.read().inputFiles()) == 2
    with pytest.raises(ValueError, match="is partitioned by"):
        PartitionedTable(spark, str(tmp_path), SCHEMA, "key").read()


def test_crawl_upsert_is_idempotent_when_replayed_out_of_order(spark, tmp_path):
    taxes = open_tax_table(spark, str(tmp_path))
    initialize_tax_table(
        taxes, scraped_taxes(spark, [{"parcel_no": p, "tax_2023": "10"} for p in "AB"])
    )
    first_crawl = bill_pages(
        spark, [("A", 1, 99, "11.00"), ("B", 1, 0, "12.00"), ("C", 1, 0, "1.00")]
    )
    second_crawl = bill_pages(
        spark,
        [("A", 2, 5, "10.00"), ("B", 2, 5, None), ("C", 2, 5, "2.00")],
        first_id=4,
    )
    for crawl in (first_crawl, second_crawl, first_crawl, second_crawl):
        upsert_crawl(taxes, crawl)
    expected = [
        ("A", 10.0, 2, "unchanged"),
        ("B", 12.0, 1, "updated"),
        ("C", 2.0, 2, "inserted"),
    ]
    assert_same_rows(
        taxes.read().select("parcel_no", "tax", "crawl_round", "action"), expected
    )
