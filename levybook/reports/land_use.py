"""Reports on tax yield per acre by land use and location. Yield is total tax over total acres, not a mean of ratios."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levybook.functions.text import tidied
from levybook.operators.keys import join_lookup
from levybook.operators.ordering import exact_quantiles
from levybook.plans.categorize import load_categorized
from levybook.plans.consolidate import load_taxed_rows
from levybook.plans.use_codes import (
    UseCodes,
    is_productive,
    load_use_codes,
    with_categories,
)
from levybook.runtime import materialize

IDLE_CATEGORIES = ["Vacant", "Parking"]


def compute_yield_by_category(parcels: DataFrame) -> DataFrame:
    """Roll up tax, acreage and yield at three levels: 'minor' category, 'major' category and 'all'."""
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'minor' WHEN 1 THEN 'major' ELSE 'all' END AS level"
    )
    totals = (
        _filter_measurable_rows(parcels)
        .rollup("major_category", "minor_category")
        .agg(*_total_aggregates(), level)
    )
    return totals.selectExpr(
        "level", "* EXCEPT (level)", "total_tax / total_acres AS tax_per_acre"
    )


def compute_yield_by_tract(parcels: DataFrame) -> DataFrame:
    """Compute overall yield, median parcel yield, most common land use and disputed row count per census tract."""
    rows = materialize(
        _filter_measurable_rows(parcels).select(
            "tractce", "major_category", "treasurer_verified", "tax", "acres"
        )
    )
    category_totals = rows.groupBy("tractce", "major_category").agg(
        *_total_aggregates(),
        F.expr("count_if(treasurer_verified = 'N') AS unverified_count"),
    )
    tract_totals = category_totals.groupBy("tractce").agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "unverified_count", "total_tax", "total_acres")
        ),
        F.expr(
            "min_by(major_category, struct(-row_count, major_category)) AS top_category"
        ),
    )
    ratios = rows.selectExpr("tractce", "tax / acres AS ratio")
    medians = exact_quantiles(
        ratios, ["tractce"], "ratio", {"median_tax_per_acre": 0.5}
    ).drop("row_count")
    return join_lookup(tract_totals, medians, ["tractce"]).selectExpr(
        *tract_totals.columns[:-1],
        "total_tax / total_acres AS tax_per_acre",
        "median_tax_per_acre",
        "top_category",
    )


def compute_shares_by_city(parcels: DataFrame) -> DataFrame:
    """Compute each category's share of its city's land and tax.

    A `productivity` above 1 means the category's tax share exceeds its land share.
    """
    city_window = Window.partitionBy("city")
    return (
        _filter_measurable_rows(parcels)
        .groupBy(tidied("city").alias("city"), "major_category")
        .agg(*_total_aggregates())
        .withColumn(
            "land_share", F.col("total_acres") / F.sum("total_acres").over(city_window)
        )
        .withColumn(
            "tax_share", F.try_divide("total_tax", F.sum("total_tax").over(city_window))
        )
        .withColumn("productivity", F.try_divide("tax_share", "land_share"))
    )


def compute_idle_land_gap(taxed_rows: DataFrame, use_codes: UseCodes) -> DataFrame:
    """Compare the tax on each ZIP's vacant lots and parking with their potential tax at its developed land's yield."""
    return (
        with_categories(taxed_rows, "property_use_code", use_codes)
        .filter(is_productive())
        .withColumn("idle", F.col("major_category").isin(IDLE_CATEGORIES))
        .groupBy("situs_zip")
        .agg(
            F.expr("count_if(idle) AS idle_rows"),
            F.expr("sum(acres) FILTER (WHERE idle) AS idle_acres"),
            F.expr("sum(tax) FILTER (WHERE idle) AS idle_tax"),
            F.expr(
                "sum(tax) FILTER (WHERE NOT idle) / sum(acres) FILTER (WHERE NOT idle) AS built_tax_per_acre"
            ),
        )
        .filter("idle_rows > 0")
        .selectExpr(
            "*",
            "idle_acres * built_tax_per_acre AS potential_tax",
            "potential_tax - idle_tax AS tax_gap",
        )
    )


def tax_per_acre_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare tax per acre across land use categories, with subtotals and a county total."""
    return compute_yield_by_category(load_categorized(spark, tables_dir))


def tax_per_acre_by_tract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the categorized parcels by census tract for mapping."""
    return compute_yield_by_tract(load_categorized(spark, tables_dir))


def city_land_and_tax_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each category's share of land area and tax by city."""
    return compute_shares_by_city(load_categorized(spark, tables_dir))


def vacant_land_tax_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the tax that each ZIP forgoes on vacant lots and parking."""
    return compute_idle_land_gap(
        load_taxed_rows(spark, tables_dir), load_use_codes(spark, tables_dir)
    )


def _filter_measurable_rows(parcels: DataFrame) -> DataFrame:
    rows = parcels.filter("tax_2023 IS NOT NULL AND acres_clean > 0")
    return rows.selectExpr("*", "double(tax_2023) AS tax", "acres_clean AS acres")


def _total_aggregates() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.sum("tax").alias("total_tax"),
        F.sum("acres").alias("total_acres"),
    ]
