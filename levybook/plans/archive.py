"""Compact the fetch log by removing duplicate fetches and superseded pages, which make up most of its size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.operators.keys import bloom_filter_by_key
from levybook.plans.pages import FETCH_ORDER, parse_fetch_outcomes
from levybook.runtime import materialize, create_scratch_folder
from levybook.sources.files import store_parquet
from levybook.sources.tables import read_table

ARCHIVE_COLUMNS = [
    "fetch_id",
    "parcel_no",
    "crawl_round",
    "fetched_at",
    "fetch_date",
    "http_status",
    "fetch_error",
    "amount",
    "is_current",
    "html",
]


def compact_fetch_log(bill_pages: DataFrame) -> DataFrame:
    """Return deduplicated fetches with their `amount`, keeping the HTML only where `is_current` is true.

    For each parcel and crawl, the latest fetch and the latest fetch with an amount are current, so the tax jobs
    produce the same rows from the compacted log as from the original. A Bloom filter drops almost all other pages
    before the shuffle.
    """
    fetches = materialize(parse_fetch_outcomes(bill_pages).distinct())
    sort_key = F.struct(*FETCH_ORDER)
    latest_exprs = F.max(sort_key), F.max(F.when(F.col("amount").isNotNull(), sort_key))
    parcel_crawls = fetches.filter("parcel_no IS NOT NULL").groupBy(
        "parcel_no", "crawl_round"
    )
    current_ids = parcel_crawls.agg(
        F.array_distinct(F.array(*latest_exprs)["fetch_id"]).alias("ids")
    )
    current_ids = materialize(
        current_ids.selectExpr("explode(ids) AS fetch_id", "true AS is_current")
    )
    pages = (
        bloom_filter_by_key(bill_pages, current_ids, "fetch_id")
        .groupBy("fetch_id")
        .agg(F.max("html").alias("html"))
    )
    compacted = fetches.join(
        current_ids.join(pages, "fetch_id"), "fetch_id", "left"
    ).fillna({"is_current": False})
    return compacted.withColumn("fetch_date", F.col("fetched_at").cast("date")).select(
        ARCHIVE_COLUMNS
    )


def archive_fetch_log(bill_pages: DataFrame, output_path: str) -> DataFrame:
    """Overwrite `output_path` with the compacted log, partitioned by `fetch_date`, and return the stored rows."""
    stored = store_parquet(
        compact_fetch_log(bill_pages).hint("rebalance", "fetch_date"),
        output_path,
        partition_by="fetch_date",
    )
    return stored.rows.select(ARCHIVE_COLUMNS)


def fetch_log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the deduplicated fetch log by date, keeping only the pages that the tax jobs still need."""
    return archive_fetch_log(
        read_table(spark, tables_dir, "bill_pages"),
        f"{create_scratch_folder(spark, 'archive')}/fetches",
    )
