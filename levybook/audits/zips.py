"""Data quality checks for the roll's ZIPs. The final table drops parcels whose ZIP is not in the ZIP lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.text import tidied, trimmed
from levybook.operators.keys import join_lookup
from levybook.operators.skew import broadcast_or_salted_join
from levybook.plans.categorize import clean_zip_codes
from levybook.plans.roll import load_roll
from levybook.runtime import materialize_and_count
from levybook.sources.tables import read_table, read_tables


def check_zips(roll: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Look up the city and state for each roll row's ZIP, and report the first failed check in `status`."""
    zip_lookup = (
        clean_zip_codes(zip_codes)
        .groupBy("zip")
        .agg(
            F.min("city").alias("zip_city"),
            F.min("state_id").alias("state_id"),
            F.collect_set(tidied("city")).alias("cities"),
        )
    )
    status = (
        F.when(F.col("zip").isNull(), "missing_zip")
        .when(F.col("cities").isNull(), "unknown_zip")
        .when(trimmed("situs_city").isNull(), "missing_city")
        .when(F.array_contains("cities", tidied("situs_city")), "ok")
        .otherwise("city_mismatch")
    )
    return broadcast_or_salted_join(
        roll.withColumn("zip", trimmed("situs_zip")),
        *materialize_and_count(zip_lookup),
        ["zip"]
    ).select(
        "row_id",
        "parcel_no",
        "situs_zip",
        "situs_city",
        "zip_city",
        "state_id",
        status.alias("status"),
    )


def repair_zips(
    roll: DataFrame, zip_codes: DataFrame, parcel_layer: DataFrame
) -> DataFrame:
    """Propose a valid ZIP for each roll row without one.

    Uses the parcel layer's ZIP, falling back to the most common ZIP on the row's map sheet.
    """
    valid_zips_and_count = materialize_and_count(
        clean_zip_codes(zip_codes).select("zip")
    )
    roll_with_zip = roll.withColumn("zip", trimmed("situs_zip"))
    shapes = parcel_layer.select(
        F.col("apn").alias("parcel_no"), trimmed("zipcode").alias("zip")
    ).dropna()
    layer_zips = (
        broadcast_or_salted_join(shapes, *valid_zips_and_count, ["zip"], "semi")
        .groupBy("parcel_no")
        .agg(F.min("zip").alias("layer_zip"))
    )
    matched = broadcast_or_salted_join(
        roll_with_zip.dropna(subset=["book", "map"]),
        *valid_zips_and_count,
        ["zip"],
        "semi"
    )
    zip_counts = matched.groupBy("book", "map", "zip").count()
    sheet_zips = zip_counts.groupBy("book", "map").agg(
        F.expr("min_by(zip, struct(-count, zip)) AS sheet_zip")
    )
    unmatched = broadcast_or_salted_join(
        roll_with_zip, *valid_zips_and_count, ["zip"], "anti"
    )
    return join_lookup(
        join_lookup(unmatched, layer_zips, ["parcel_no"]), sheet_zips, ["book", "map"]
    ).selectExpr(
        "row_id",
        "parcel_no",
        "situs_zip",
        "coalesce(layer_zip, sheet_zip) AS repaired_zip",
        "nvl2(layer_zip, 'layer', nvl2(sheet_zip, 'sheet', 'none')) AS source",
    )


def zip_city_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every parcel's ZIP and city against the ZIP lookup table."""
    return check_zips(
        load_roll(spark, tables_dir), read_table(spark, tables_dir, "zip_codes")
    )


def situs_zip_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose a ZIP for the parcels that ZIP validation would drop."""
    return repair_zips(
        load_roll(spark, tables_dir),
        *read_tables(spark, tables_dir, "zip_codes", "parcel_layer")
    )
