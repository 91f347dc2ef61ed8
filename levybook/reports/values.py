"""Reports on the assessor's market values: effective tax rates, value by legal class and comparable parcels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.numbers import number
from levybook.operators.keys import join_lookup
from levybook.operators.nearest import find_nearest_neighbours
from levybook.operators.ordering import exact_quantiles
from levybook.plans.consolidate import parcel_taxes
from levybook.plans.roll import current_parcels, legal_class, load_roll, market_value
from levybook.runtime import materialize
from levybook.sources.tables import read_table

SLOT_ORDINALS = ["1st", "2nd", "3rd", "4th"]
SLOT_VALUE_COLUMNS = {
    "land": "land_full_cash_value",
    "improvement": "imp_full_cash_value",
}


def compute_effective_rates(roll: DataFrame, scraped_taxes: DataFrame) -> DataFrame:
    """Compute the aggregate and median effective tax rate (tax / market value) for each legal class."""
    values_df = current_parcels(roll, legal_class(), market_value().alias("value"))
    taxed_df = values_df.join(parcel_taxes(scraped_taxes), "parcel_no").filter(
        "value > 0 AND tax IS NOT NULL"
    )
    parcels = materialize(
        taxed_df.selectExpr("legal_class", "tax", "value", "tax / value AS rate")
    )
    totals = parcels.groupBy("legal_class").agg(
        F.sum("tax").alias("total_tax"), F.sum("value").alias("total_value")
    )
    medians = exact_quantiles(parcels, ["legal_class"], "rate", {"median_rate": 0.5})
    return join_lookup(totals, medians, ["legal_class"]).selectExpr(
        "legal_class",
        "row_count AS parcel_count",
        "total_tax",
        "total_value",
        "total_tax / total_value AS effective_rate",
        "median_rate",
    )


def compute_value_by_legal_class(roll: DataFrame) -> DataFrame:
    """Sum land and improvement value by tax area and legal class, allocated by each parcel's class percentages."""
    slots = [
        F.when(
            F.col(f"{component}_{ordinal}").isNotNull(),
            F.struct(
                F.col(f"{component}_{ordinal}").alias("class_code"),
                F.lit(component).alias("part"),
                (
                    F.col(f"{component}_base")
                    * number(f"{component}_ratio_{ordinal}")
                    / 100
                ).alias("worth"),
            ),
        )
        for component in SLOT_VALUE_COLUMNS
        for ordinal in SLOT_ORDINALS
    ]
    values_df = roll.withColumns(
        {
            f"{component}_base": number(col)
            for component, col in SLOT_VALUE_COLUMNS.items()
        }
    )
    return (
        current_parcels(values_df, "tax_area_code", F.array(*slots).alias("slots"))
        .select("parcel_no", "tax_area_code", F.inline("slots"))
        .filter("worth IS NOT NULL")
        .groupBy("tax_area_code", "class_code")
        .agg(
            F.count_distinct("parcel_no").alias("parcel_count"),
            *(
                F.expr(f"sum(if(part = '{name}', worth, 0)) AS {name}_value")
                for name in SLOT_VALUE_COLUMNS
            ),
        )
    )


def find_comparables(roll: DataFrame, count: int = 3) -> DataFrame:
    """Find each parcel's `count` nearest neighbours by size and value within its neighbourhood and use group."""
    group_cols = ["neighborhood_code", "property_use_code_major"]
    parcels = current_parcels(
        roll, *group_cols, number("acres").alias("size"), market_value().alias("value")
    )
    valid_df = parcels.filter(
        "neighborhood_code IS NOT NULL AND size > 0 AND value > 0 AND value < double('inf')"
    )
    neighbours = find_nearest_neighbours(
        valid_df, group_cols, "parcel_no", "size", "value", count
    )
    return neighbours.withColumnRenamed("neighbour", "comparable_no")


def effective_rate_by_legal_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the tax per dollar of market value across legal classes."""
    return compute_effective_rates(
        load_roll(spark, tables_dir), read_table(spark, tables_dir, "scraped_taxes")
    )


def legal_class_value_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the tax base of each tax area by legal class."""
    return compute_value_by_legal_class(load_roll(spark, tables_dir))


def comparable_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each parcel's three closest comparables, as used in a valuation appeal."""
    return find_comparables(load_roll(spark, tables_dir))
