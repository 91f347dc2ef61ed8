"""Maintain a table of each parcel's current tax amount, upserted from each crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.operators.keys import latest_per_key
from levybook.plans.backfill import list_crawl_rounds
from levybook.plans.consolidate import parcel_taxes
from levybook.plans.pages import FETCH_ORDER, parse_fetch_outcomes
from levybook.runtime import create_scratch_folder
from levybook.sources.batches import KeyedTable
from levybook.sources.tables import read_tables

SCHEMA = (
    "parcel_no string, tax double, crawl_round int, fetched_at timestamp_ntz, fetch_id bigint, "
    "action string, scraped_tax double"
)
PRECEDENCE_COLUMNS = ["crawl_round", *FETCH_ORDER]


def open_tax_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, SCHEMA, ["parcel_no"])


def initialize_tax_table(table: KeyedTable, scraped: DataFrame) -> None:
    """Seed a new table with scraped amounts. `scraped_tax` stores the baseline used to derive `action`."""
    initial_rows = parcel_taxes(scraped).selectExpr(
        "parcel_no",
        "tax",
        "cast(NULL AS int) AS crawl_round",
        "cast(NULL AS timestamp_ntz) AS fetched_at",
        "cast(NULL AS bigint) AS fetch_id",
        "'unchanged' AS action",
        "tax AS scraped_tax",
    )
    table.upsert(initial_rows, 0)


def upsert_crawl(table: KeyedTable, pages: DataFrame) -> None:
    """Upsert each parcel's latest amount in `pages` as one batch.

    Failed fetches and fetches no newer than the stored one are ignored, so it is safe to merge a crawl
    twice or out of order.
    """
    valid_fetches = parse_fetch_outcomes(pages).filter(
        "parcel_no IS NOT NULL AND amount IS NOT NULL"
    )
    latest_fetches = latest_per_key(
        valid_fetches,
        ["parcel_no"],
        PRECEDENCE_COLUMNS,
        ["amount", *PRECEDENCE_COLUMNS],
    )
    existing = table.read().select(
        "parcel_no",
        "action",
        "scraped_tax",
        F.struct(*PRECEDENCE_COLUMNS).alias("set_by"),
    )
    tax = F.col("amount").cast("double")
    action = (
        F.when(F.col("action").isNull() | (F.col("action") == "inserted"), "inserted")
        .when(tax == F.col("scraped_tax"), "unchanged")
        .otherwise("updated")
    )
    changes = (
        latest_fetches.join(existing, "parcel_no", "left")
        .filter(
            F.col("set_by.fetch_id").isNull()
            | (F.struct(*PRECEDENCE_COLUMNS) > F.col("set_by"))
        )
        .select(
            "parcel_no",
            tax.alias("tax"),
            *PRECEDENCE_COLUMNS,
            action.alias("action"),
            "scraped_tax"
        )
    )
    table.upsert(changes, table.next_batch_id())


def tax_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initialize the tax table from scraped amounts and upsert every crawl in the fetch log."""
    scraped, bill_pages = read_tables(spark, tables_dir, "scraped_taxes", "bill_pages")
    table = open_tax_table(spark, create_scratch_folder(spark, "tax-table"))
    initialize_tax_table(table, scraped)
    for crawl_round in list_crawl_rounds(bill_pages):
        upsert_crawl(table, bill_pages.filter(F.col("crawl_round") == crawl_round))
    return table.read().select("parcel_no", "tax", "crawl_round", "fetch_id", "action")
