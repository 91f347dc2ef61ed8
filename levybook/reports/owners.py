"""Land ownership reports. Owners are identified by normalized name; `linkage` matches related names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.text import tidied, trimmed, zip5
from levybook.operators.ordering import ordered_scan
from levybook.plans.categorize import clean_zip_codes
from levybook.plans.consolidate import parcel_taxes
from levybook.plans.roll import current_parcels, load_roll
from levybook.runtime import materialize, create_scratch_folder
from levybook.sources.files import store_parquet
from levybook.sources.tables import read_table

# 2**14 registers take at most 16 KB and give a standard error of 0.8%.
SKETCH_PRECISION = 14


def rank_owner_portfolios(roll: DataFrame, scraped_taxes: DataFrame) -> DataFrame:
    """Rank owners of two or more parcels by parcel count, with their total acreage, total tax and ZIP count."""
    parcels = current_parcels(
        roll, tidied("owners_name").alias("owner"), "situs_zip", "acres_clean"
    )
    owners = materialize(
        parcels.filter("owner IS NOT NULL")
        .join(parcel_taxes(scraped_taxes), "parcel_no", "left")
        .groupBy("owner")
        .agg(
            F.count("*").alias("parcel_count"),
            F.count_distinct("situs_zip").alias("zip_count"),
            F.count("tax").alias("taxed_count"),
            F.expr("sum(greatest(acres_clean, 0)) AS total_acres"),
            F.expr("sum(coalesce(tax, 0)) AS total_tax"),
        )
        .filter("parcel_count >= 2")
    )
    sizes = owners.groupBy("parcel_count").agg(
        F.count("*").alias("owners"), F.expr("-parcel_count AS largest_first")
    )
    ranks = ordered_scan(sizes, [], ["largest_first"], sums=["owners"])
    # Safe to broadcast: n parcels yield fewer than sqrt(2n) distinct portfolio sizes.
    ranks = F.broadcast(
        ranks.selectExpr("parcel_count", "running_owners - owners + 1 AS size_rank")
    )
    return owners.join(ranks, "parcel_count").select(*owners.columns, "size_rank")


def count_absentee_parcels(roll: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Count the parcels in each known ZIP, bucketed by distance to the owner's mailing address."""
    zip_lookup = (
        clean_zip_codes(zip_codes)
        .groupBy("zip")
        .agg(F.min("state_id"), F.min("county_name"), F.lit(True))
    )
    mail_zip = zip5(F.trim("owners_zip_code"))
    parcels = current_parcels(
        roll, trimmed("situs_zip").alias("zip"), mail_zip.alias("mail_zip")
    )
    distance_buckets = {
        "unknown": "mail_known IS NULL",
        "same_zip": "zip = mail_zip",
        "same_county": "state = mail_state AND county = mail_county",
        "same_state": "state = mail_state",
        "elsewhere": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in distance_buckets.items()
    )
    return (
        parcels.groupBy("zip", "mail_zip")
        .count()
        .join(zip_lookup.toDF("zip", "state", "county", "known"), "zip")
        .join(
            zip_lookup.toDF("mail_zip", "mail_state", "mail_county", "mail_known"),
            "mail_zip",
            "left",
        )
        .withColumn("distance", F.expr(f"CASE {when_clauses} END"))
        .groupBy("zip")
        .agg(
            F.sum("count").alias("parcel_count"),
            *(
                F.expr(f"sum(if(distance = '{name}', count, 0)) AS {name}_count")
                for name in distance_buckets
            ),
        )
    )


def build_owner_sketches(roll: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog `sketch` of owners for each ZIP and use group."""
    return roll.groupBy("situs_zip", "property_use_code_major").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(tidied("owners_name"), SKETCH_PRECISION).alias("sketch"),
    )


def estimate_owner_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches from one or more deliveries to estimate distinct owners at the 'zip', 'use' and 'all' levels."""

    def estimate_level(level: str, key: Column, *group_cols: str) -> DataFrame:
        estimates = sketches.groupBy(*group_cols).agg(
            F.expr("coalesce(sum(row_count), 0) AS row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("owner_estimate"),
        )
        return estimates.select(
            F.lit(level).alias("level"),
            key.alias("group_key"),
            "row_count",
            "owner_estimate",
        )

    return (
        estimate_level("zip", F.col("situs_zip"), "situs_zip")
        .union(
            estimate_level(
                "use", F.col("property_use_code_major"), "property_use_code_major"
            )
        )
        .union(estimate_level("all", F.lit(None)))
    )


def owner_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank owners of multiple parcels."""
    return rank_owner_portfolios(
        load_roll(spark, tables_dir), read_table(spark, tables_dir, "scraped_taxes")
    )


def absentee_ownership_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count parcels per ZIP by owner location: same ZIP, same county, same state or elsewhere."""
    return count_absentee_parcels(
        load_roll(spark, tables_dir), read_table(spark, tables_dir, "zip_codes")
    )


def approx_distinct_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write owner sketches to Parquet and use them to estimate distinct owners at each level."""
    output_path = f"{create_scratch_folder(spark, 'owners')}/sketches"
    return estimate_owner_counts(
        store_parquet(
            build_owner_sketches(load_roll(spark, tables_dir)), output_path
        ).rows
    )
