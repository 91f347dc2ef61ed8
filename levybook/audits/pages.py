"""Data quality checks for fetched bill pages and the values scraped from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.numbers import is_valid_amount
from levybook.functions.pages import extract_amount_by_label, page_amount, shown_parcel
from levybook.operators.columns import with_columns_once
from levybook.operators.ordering import ordered_scan
from levybook.plans.pages import FETCH_ORDER, parse_fetch_outcomes
from levybook.sources.tables import read_rebalanced_table, read_table

TOTAL_LABEL = "Total tax 2023"
SAMPLE_ONE_IN = 50


def find_misleading_pages(bill_pages: DataFrame) -> DataFrame:
    """Return bill pages that show the wrong parcel or whose first dollar amount differs from the total."""
    extracted_columns = {
        "shown_parcel": shown_parcel("html"),
        "amount": page_amount("html"),
        "total": extract_amount_by_label("html", TOTAL_LABEL),
    }
    flagged = with_columns_once(bill_pages, extracted_columns).selectExpr(
        "fetch_id",
        "parcel_no",
        "shown_parcel",
        "NOT parcel_no <=> shown_parcel AS wrong_parcel",
        "amount",
        "total",
        "nvl(total != try_cast(amount AS decimal(38,20)), total IS NOT NULL) AS wrong_amount",
    )
    return flagged.filter(
        "shown_parcel IS NOT NULL AND (wrong_parcel OR wrong_amount)"
    ).distinct()


def build_amount_history(bill_pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per parcel and run of consecutive fetches with the same amount.

    A frequently polled parcel is split across tasks like any other range of the log, which avoids skew.
    """
    fetches = (
        parse_fetch_outcomes(bill_pages)
        .filter("parcel_no IS NOT NULL AND amount IS NOT NULL")
        .selectExpr(
            "parcel_no", *FETCH_ORDER, "double(amount) AS amount", "1 AS fetches"
        )
        .distinct()
    )
    change_points = (
        ordered_scan(
            fetches, ["parcel_no"], FETCH_ORDER, sums=["fetches"], lags=["amount"]
        )
        .filter("NOT amount <=> previous_amount")
        .selectExpr(
            "parcel_no",
            "amount",
            "fetched_at",
            "running_fetches AS position",
            "total_fetches",
            "1 AS runs",
        )
    )
    versions = ordered_scan(
        change_points,
        ["parcel_no"],
        ["position"],
        sums=["runs"],
        leads=["position", "fetched_at"],
    )
    return versions.selectExpr(
        "parcel_no",
        "int(running_runs) AS version_no",
        "amount",
        "coalesce(next_position, total_fetches + 1) - position AS fetch_count",
        "fetched_at AS valid_from",
        "next_fetched_at AS valid_to",
    )


def draw_stratified_sample(
    scraped: DataFrame, sample_one_in: int = SAMPLE_ONE_IN, seed: int = 0
) -> DataFrame:
    """Uniformly sample exactly one in `sample_one_in` (rounded up) of each ZIP's successfully scraped parcels.

    The parcels with the smallest hashes are selected, so the sample depends only on the rows and the seed.
    """
    parcels = scraped.filter(
        is_valid_amount("tax_2023") & F.col("parcel_no").isNotNull()
    )
    hashed_parcels = (
        parcels.select("situs_zip", "parcel_no")
        .distinct()
        .withColumns(
            {
                "lot": F.xxhash64(F.lit(seed), "situs_zip", "parcel_no"),
                "parcels": F.lit(1),
            }
        )
    )
    return (
        ordered_scan(
            hashed_parcels, ["situs_zip"], ["lot", "parcel_no"], sums=["parcels"]
        )
        .withColumn(
            "sample_size",
            F.expr(f"(total_parcels + {sample_one_in - 1}) DIV {sample_one_in}"),
        )
        .filter("running_parcels <= sample_size")
        .selectExpr(
            "situs_zip",
            "parcel_no",
            "total_parcels AS population",
            "sample_size",
            "population / sample_size AS weight",
        )
    )


def page_scrape_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the fetched pages from which the scraper extracts an incorrect amount."""
    return find_misleading_pages(read_rebalanced_table(spark, tables_dir, "bill_pages"))


def page_amount_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the change history of each parcel's displayed amount across all fetches."""
    return build_amount_history(read_table(spark, tables_dir, "bill_pages"))


def rescrape_audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of each ZIP's scraped parcels for spot checks against the site."""
    return draw_stratified_sample(read_table(spark, tables_dir, "scraped_taxes"))
