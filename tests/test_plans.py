"""Tests for the query plan properties that determine performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from levybook.audits.pages import page_scrape_audit
from levybook.catalog import QUERIES
from levybook.definitions import build_definition_sql
from levybook.operators.skew import HOT_ROWS_SETTING
from levybook.plans.charges import treasurer_net_tax
from levybook.plans.pages import get_latest_amounts, make_log_lookup
from levybook.plans.roll import current_parcels, load_roll
from levybook.plans.scrape import with_amounts
from levybook.plans.use_codes import use_code_classify
from levybook.reports.land_use import tax_per_acre_by_category
from levybook.sources.files import rebalance_scan
from levybook.sources.tables import read_table
from tests.helpers import assert_same_rows, get_final_plan, run_sql


@pytest.fixture(autouse=True)
def whole_plans(configure, many_tasks):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


def test_roll_scan_prunes_unused_columns(spark, small_county):
    (schema,) = re.findall(
        "ReadSchema: (.*)",
        get_final_plan(current_parcels(load_roll(spark, small_county), "situs_zip")),
    )
    expected = {
        "row_id",
        "record_type",
        "book",
        "map",
        "item",
        "property_use_code",
        "situs_zip",
    }
    assert set(re.findall(r"(\w+):", schema)) == expected


def test_latest_amounts_use_filter_pushdown_and_partial_aggregation(
    spark, small_county
):
    post_shuffle, pre_shuffle = get_final_plan(
        get_latest_amounts(read_table(spark, small_county, "bill_pages"), 2)
    ).split("Exchange")
    assert (
        "EqualTo(crawl_round,2)" in pre_shuffle
        and "partial_max_by" in pre_shuffle
        and "html" not in post_shuffle
    )


def test_log_lookup_parses_only_worklist_pages_and_shuffles_them_once(
    spark, small_county
):
    worklist_df = (
        load_roll(spark, small_county).filter("situs_zip IS NULL").select("parcel_no")
    )
    lookup_amounts = make_log_lookup(read_table(spark, small_county, "bill_pages"))
    assert 0 < lookup_amounts(worklist_df, 1).count() <= worklist_df.count()
    post_join, pre_join = get_final_plan(
        with_amounts(worklist_df, lookup_amounts)
    ).split("LeftSemi")
    assert "regexp_" in post_join.rpartition("Generate")[2] and "html" in pre_join
    assert (
        post_join.count("Exchange hashpartitioning(parcel_no")
        == post_join.count("Exchange")
        == 2
    )


def test_net_tax_uses_one_scan_and_one_shuffle_of_partial_sums(spark, small_county):
    post_shuffle, pre_shuffle = get_final_plan(
        treasurer_net_tax(spark, small_county)
    ).split("Exchange")
    assert (
        pre_shuffle.count("FileScan") == 1
        and "partial_sum" in pre_shuffle
        and "record#" not in post_shuffle
    )


def test_filter_does_not_reparse_pages(spark, small_county):
    assert (
        get_final_plan(page_scrape_audit(spark, small_county)).count("Total tax 2023")
        == 1
    )


def test_use_codes_are_classified_without_a_shuffle(spark, small_county):
    plan = get_final_plan(use_code_classify(spark, small_county))
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan


def test_final_joins_avoid_python_udfs_cartesian_products_and_single_partition(
    spark, small_county
):
    plan = get_final_plan(tax_per_acre_by_category(spark, small_county))
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )
    assert not re.search("Exchange hashpartitioning.*zip", plan)


@pytest.mark.parametrize(
    "name",
    [
        "tax_scrape_pending_zips",
        "parcel_tax_categorize",
        "comparable_parcels",
        "similar_owner_names",
    ],
)
def test_salting_preserves_results(spark, damaged_county, configure, name):
    configure({HOT_ROWS_SETTING: "3"})
    assert_same_rows(
        QUERIES[name](spark, damaged_county),
        run_sql(damaged_county, build_definition_sql(name)),
    )


@pytest.mark.parametrize(
    "row_group_bytes, is_shuffled", [(1 << 30, True), (1 << 13, False)]
)
def test_rebalance_scan_repartitions_only_unsplittable_tables(
    spark, tmp_path, row_group_bytes, is_shuffled
):
    path = f"{tmp_path}/a table"
    df = spark.range(50_000, numPartitions=1).withColumn(
        "text", F.sha2(F.col("id").cast("string"), 256)
    )
    df.write.option("parquet.block.size", row_group_bytes).parquet(path)
    scan_df = spark.read.parquet(path)
    rebalanced_df = rebalance_scan(scan_df, "id")
    assert (rebalanced_df is not scan_df) == (
        is_shuffled and spark.sparkContext.defaultParallelism > 2
    )
    assert rebalanced_df.count() == 50_000
