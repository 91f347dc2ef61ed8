"""Consolidate the scrape output into one typed table and derive the base views for reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.numbers import number, parse_valid_amount
from levybook.functions.text import nullify_empty_strings
from levybook.operators.columns import with_columns_once
from levybook.plans.scrape import restore_scrape_folder
from levybook.runtime import create_scratch_folder, work_folder
from levybook.sources.files import WriteResult, store_parquet
from levybook.sources.partitioned import PartitionedFolder
from levybook.sources.tables import read_table


def tax_per_acre() -> Column:
    """Divide `tax_2023` by the numeric `acres_clean`; null if the tax is non-numeric or acreage is null or zero."""
    return F.try_divide(number("tax_2023"), "acres_clean")


def consolidate(scraped: DataFrame) -> DataFrame:
    """Cast acreage to a number and add `tax_per_acre`. `tax_2023` stays a string, as it may hold a fetch error."""
    typed = nullify_empty_strings(scraped.drop("results")).withColumn(
        "acres_clean", number("acres_clean")
    )
    return typed.withColumn("tax_per_acre", tax_per_acre())


def consolidate_folder(folder: PartitionedFolder, output_path: str) -> WriteResult:
    """Write the completed partitions of a scrape as one Parquet table."""
    return store_parquet(consolidate(folder.read()), output_path)


def taxed_rows(scraped: DataFrame) -> DataFrame:
    """Keep rows with a valid amount and positive acreage, adding numeric `tax`, `acres` and `tax_per_acre`."""
    return (
        with_columns_once(
            scraped,
            {"tax": parse_valid_amount("tax_2023"), "acres": number("acres_clean")},
        )
        .filter("tax IS NOT NULL AND acres > 0")
        .selectExpr("*", "try_divide(tax, acres) AS tax_per_acre")
    )


def parcel_taxes(scraped: DataFrame) -> DataFrame:
    """Return each scraped parcel's maximum valid amount as `tax`, or null if it has none."""
    by_parcel = scraped.filter("parcel_no IS NOT NULL").groupBy("parcel_no")
    return by_parcel.agg(F.max(parse_valid_amount("tax_2023")).alias("tax"))


def load_taxed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxed_rows(read_table(spark, tables_dir, "scraped_taxes"))


def tax_consolidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine the scrape's per-ZIP CSV files into one Parquet table with tax per acre."""
    with work_folder(spark, "scrape") as path:
        folder = restore_scrape_folder(spark, tables_dir, path)
        return consolidate_folder(
            folder, f"{create_scratch_folder(spark, 'consolidate')}/consolidated"
        ).rows
