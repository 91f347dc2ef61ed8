"""Backfill tax amounts by refetching the parcels whose scrape returned no valid amount."""

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levybook.functions.numbers import is_valid_amount
from levybook.operators.keys import latest_per_key
from levybook.operators.skew import salted_join
from levybook.plans.consolidate import consolidate, tax_per_acre
from levybook.plans.pages import (
    BACKFILL_CRAWL,
    FETCH_ORDER,
    SCRAPE_CRAWL,
    AmountLookup,
    parse_fetch_outcomes,
    make_log_lookup,
)
from levybook.runtime import (
    collect_bounded,
    materialize,
    materialize_and_count,
    create_scratch_folder,
)
from levybook.sources.files import WriteResult, store_parquet
from levybook.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

MAX_CRAWLS = 1_000_000


def find_unresolved_parcels(scraped: DataFrame) -> DataFrame:
    """Return the parcels with no valid amount in any row, with their row counts and failure text."""
    return (
        scraped.filter("parcel_no IS NOT NULL")
        .groupBy("parcel_no")
        .agg(
            F.min("situs_zip").alias("situs_zip"),
            F.count("*").alias("row_count"),
            F.count_if(F.col("tax_2023").isNull()).alias("null_count"),
            F.min("tax_2023").alias("failure_text"),
            F.bool_or(is_valid_amount("tax_2023")).alias("has_amount"),
        )
        .filter("NOT has_amount")
        .drop("has_amount")
    )


def refetch_unresolved_rows(
    consolidated: DataFrame, amount_lookup: AmountLookup
) -> DataFrame:
    """Return the rows of unresolved parcels with a refetched amount, which may still be null."""
    unresolved = find_unresolved_parcels(consolidated).select("parcel_no")
    outcomes = unresolved.join(
        amount_lookup(unresolved, BACKFILL_CRAWL), "parcel_no", "left"
    )
    return (
        salted_join(
            consolidated.filter(~is_valid_amount("tax_2023")),
            outcomes,
            "parcel_no",
            "inner",
        )
        .withColumn("tax_2023", F.col("amount"))
        .withColumn("tax_per_acre", tax_per_acre())
        .drop("amount")
    )


def backfill(consolidated: DataFrame, amount_lookup: AmountLookup) -> DataFrame:
    """Union the rows that have a valid amount with the refetched rows.

    A failed row is dropped if another row for its parcel has a valid amount, or if its `parcel_no` is null.
    """
    refetched, row_count = materialize_and_count(
        refetch_unresolved_rows(consolidated, amount_lookup)
    )
    log.info("backfill: %d rows needed a new fetch", row_count)
    return consolidated.filter(is_valid_amount("tax_2023")).unionByName(refetched)


def write_backfill(
    consolidated: DataFrame, amount_lookup: AmountLookup, output_path: str
) -> WriteResult:
    return store_parquet(backfill(consolidated, amount_lookup), output_path)


def list_crawl_rounds(bill_pages: DataFrame) -> list[int]:
    """Return the distinct `crawl_round` values in the fetch log, in ascending order."""
    crawl_rounds = collect_bounded(
        bill_pages.select("crawl_round").distinct(), MAX_CRAWLS, "crawls"
    )
    return sorted(row.crawl_round for row in crawl_rounds)


def resolve_parcels(scraped: DataFrame, bill_pages: DataFrame) -> DataFrame:
    """Return the first successful retry round, its amount and the attempt count for each unresolved parcel.

    A round succeeds if its latest fetch for the parcel has an amount. Parcels are independent of each other,
    so all rounds are evaluated in a single pass.
    """
    unresolved = find_unresolved_parcels(scraped).select("parcel_no")
    retries = bill_pages.filter(
        (F.col("crawl_round") > SCRAPE_CRAWL) & F.col("parcel_no").isNotNull()
    )
    latest_fetches = latest_per_key(
        parse_fetch_outcomes(retries),
        ["parcel_no", "crawl_round"],
        FETCH_ORDER,
        ["amount"],
    )
    crawl_round = F.col("crawl_round")
    resolved_round = F.col("settled_round")
    first_success = F.min(F.when(F.col("amount").isNotNull(), crawl_round)).over(
        Window.partitionBy("parcel_no")
    )
    return (
        unresolved.join(latest_fetches, "parcel_no", "left")
        .withColumn("settled_round", first_success)
        .groupBy("parcel_no")
        .agg(
            F.max(F.when(crawl_round == resolved_round, F.col("amount"))).alias(
                "tax_2023"
            ),
            F.max(resolved_round).alias("settled_round"),
            F.count_if(crawl_round <= F.coalesce(resolved_round, crawl_round))
            .cast("int")
            .alias("attempts"),
        )
    )


def count_unresolved_by_crawl(
    resolutions: DataFrame, bill_pages: DataFrame
) -> dict[int, int]:
    """Count the parcels in the output of `resolve_parcels` that remain unresolved after each retry round."""
    round_counts = Counter(
        dict(
            collect_bounded(
                resolutions.groupBy("settled_round").count(), MAX_CRAWLS, "crawls"
            )
        )
    )
    unresolved_count = round_counts.total()
    unresolved_by_round = {}
    for crawl_round in list_crawl_rounds(
        bill_pages.filter(F.col("crawl_round") > SCRAPE_CRAWL)
    ):
        unresolved_count -= round_counts[crawl_round]
        unresolved_by_round[crawl_round] = unresolved_count
    return unresolved_by_round


def rescrape_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the parcels that need to be refetched."""
    return find_unresolved_parcels(read_table(spark, tables_dir, "scraped_taxes"))


def tax_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill missing amounts in the scraped rows from the second crawl and write the result."""
    scraped, bill_pages = read_tables(spark, tables_dir, "scraped_taxes", "bill_pages")
    output_path = f"{create_scratch_folder(spark, 'backfill')}/backfilled"
    return write_backfill(
        consolidate(scraped), make_log_lookup(bill_pages), output_path
    ).rows


def backfill_until_settled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve missing amounts across all retry rounds, logging how many parcels remain after each."""
    scraped, bill_pages = read_tables(spark, tables_dir, "scraped_taxes", "bill_pages")
    resolutions = materialize(resolve_parcels(scraped, bill_pages))
    for crawl_round, unresolved_count in count_unresolved_by_crawl(
        resolutions, bill_pages
    ).items():
        log.info("after crawl %d: %d parcels open", crawl_round, unresolved_count)
    return resolutions
