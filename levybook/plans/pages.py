"""Extract billed amounts from the treasurer's website, using either the fetch log or live requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.pages import (
    bill_lines,
    extract_line_amount,
    extract_line_label,
    page_amount,
)
from levybook.operators.columns import with_columns_once
from levybook.operators.keys import latest_per_key, bloom_filter_by_key
from levybook.plans.roll import load_roll
from levybook.runtime import materialize, create_scratch_folder
from levybook.sources import filesystem
from levybook.sources.tables import SCHEMAS, read_rebalanced_table, read_table
from levybook.sources.web import BillSite, fetch_pages

# `crawl_round` values, which identify the job that requested a page.
SCRAPE_CRAWL = 1
BACKFILL_CRAWL = 2
RECHECK_CRAWL = 3
FETCH_ORDER = ["fetched_at", "fetch_id"]

SITE_URL_SETTING = "spark.levybook.billUrl"
# A reserved domain that never resolves, so no request is sent until an operator configures the real URL.
PLACEHOLDER_URL = "https://bills.county.invalid/parcel/{parcel}"

# Takes a DataFrame with `parcel_no` and a crawl round; returns at most one `amount` per non-null `parcel_no`.
AmountLookup = Callable[[DataFrame, int], DataFrame]


def parse_fetch_outcomes(bill_pages: DataFrame) -> DataFrame:
    """Parse each page's `amount` and drop the HTML so that it is never shuffled."""
    return with_columns_once(
        bill_pages.drop("amount"), {"amount": page_amount("html")}
    ).drop("html")


def get_latest_amounts(bill_pages: DataFrame, crawl_round: int) -> DataFrame:
    """Return the amount from each parcel's latest fetch in a crawl round; null if that fetch failed."""
    fetches = bill_pages.filter(
        (F.col("crawl_round") == crawl_round) & F.col("parcel_no").isNotNull()
    )
    return latest_per_key(
        parse_fetch_outcomes(fetches), ["parcel_no"], FETCH_ORDER, ["amount"]
    )


def make_log_lookup(bill_pages: DataFrame) -> AmountLookup:
    """Build a lookup that reads the fetch log, pruned to the requested parcels with a Bloom filter."""
    return lambda parcels, crawl_round: get_latest_amounts(
        bloom_filter_by_key(bill_pages, parcels, "parcel_no"), crawl_round
    )


def make_live_lookup(site: BillSite, log_path: str) -> AmountLookup:
    """Build a lookup that fetches pages live and appends them to the fetch log at `log_path`."""
    return lambda parcels, crawl_round: get_latest_amounts(
        crawl(parcels, site, crawl_round, log_path), crawl_round
    )


def crawl(
    parcels: DataFrame, site: BillSite, crawl_round: int, log_path: str
) -> DataFrame:
    """Fetch each parcel's page once, append pages and failures to the Parquet fetch log, and return them."""
    spark = parcels.sparkSession
    existing_log = spark.read.schema(SCHEMAS["bill_pages"]).parquet(
        filesystem.make_folder(spark, log_path)
    )
    max_fetch_id = existing_log.agg(F.max("fetch_id")).first()[0] or 0
    pages_with_ids = fetch_pages(parcels, site).withColumns(
        {
            "fetch_id": F.monotonically_increasing_id() + max_fetch_id + 1,
            "crawl_round": F.lit(crawl_round),
        }
    )
    fetched = materialize(pages_with_ids.select(existing_log.columns))
    fetched.write.parquet(log_path, mode="append")
    return fetched


def extract_amounts(bill_pages: DataFrame) -> DataFrame:
    """Return one row per fetch with either `amount` or `error`, so error text is never mistaken for an amount."""
    error = F.when(
        F.col("amount").isNull(), F.coalesce("fetch_error", F.lit("no amount"))
    )
    outcomes = parse_fetch_outcomes(bill_pages)
    return outcomes.select(
        "fetch_id", "parcel_no", "crawl_round", "amount", error.alias("error")
    ).distinct()


def extract_bill_lines(bill_pages: DataFrame) -> DataFrame:
    """Explode each fetched page into one row per labelled line item, with its amount if parseable."""
    pages = bill_pages.filter("html IS NOT NULL").select(
        "fetch_id", "parcel_no", bill_lines("html").alias("lines")
    )
    lines = pages.distinct().select(
        "fetch_id", "parcel_no", F.posexplode("lines").alias("index", "line")
    )
    return lines.select(
        "fetch_id",
        (F.col("index") + 1).alias("line_no"),
        "parcel_no",
        extract_line_label("line").alias("label"),
        extract_line_amount("line").alias("amount"),
    )


def live_bill_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch the bill for every parcel on the roll from the URL configured in `spark.levybook.billUrl`."""
    site = BillSite(spark.conf.get(SITE_URL_SETTING, PLACEHOLDER_URL))
    fetched = crawl(
        load_roll(spark, tables_dir),
        site,
        SCRAPE_CRAWL,
        create_scratch_folder(spark, "bill-pages"),
    )
    return fetched.withColumn("amount", page_amount("html"))


def page_amount_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the billed amount or the error for every fetch in the log."""
    return extract_amounts(read_table(spark, tables_dir, "bill_pages"))


def page_bill_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every labelled line item in the fetched bills, such as totals, levies and state aid."""
    return extract_bill_lines(read_rebalanced_table(spark, tables_dir, "bill_pages"))
