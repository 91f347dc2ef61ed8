"""Cross-source checks: parcel coverage per source, and row loss or fan-out in joins."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.text import trimmed
from levybook.operators.keys import join_lookup
from levybook.operators.skew import salted_join
from levybook.plans.categorize import clean_zip_codes
from levybook.plans.layer import select_layer_attributes
from levybook.plans.roll import clean_roll, load_roll
from levybook.plans.treasurer import (
    MAIN,
    filter_by_record_type,
    parcel_key,
    parcel_number,
    tag_records,
)
from levybook.plans.use_codes import (
    NON_PRODUCTIVE,
    UseCodes,
    is_productive,
    load_use_codes,
    with_categories,
)
from levybook.plans.validation import load_flagged
from levybook.sources.tables import read_tables

# With this many counters, the sketch's error is at most 3.5 / 4096 of the total, which is under 0.1%.
SKETCH_COUNTERS = 4096
SKEWED_KEY_SHARE = 0.0075


def count_parcels_by_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per non-null `parcel_no` in each single-column source. `in_all` flags parcels found in every source.

    A union needs only one shuffle of partial counts, whereas outer joins would need one per source.
    """
    tagged_dfs = (
        df.toDF("parcel_no").withColumn("source", F.lit(i))
        for i, df in enumerate(sources.values())
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .filter("parcel_no IS NOT NULL")
        .groupBy("parcel_no")
        .agg(
            *(
                F.expr(f"count_if(source = {index})").alias(name)
                for index, name in enumerate(sources)
            )
        )
        .withColumn("in_all", F.array_min(F.array(*sources)) > 0)
    )


def compute_loss_funnel(
    verified: DataFrame,
    roll: DataFrame,
    layer: DataFrame,
    zip_codes: DataFrame,
    use_codes: UseCodes,
) -> DataFrame:
    """Aggregate the verified row count, total tax and output row count by `categorize` outcome.

    Fan-out is computed by multiplying match counts, so this runs even when the full joins would cause a row explosion.
    """
    is_excluded = F.col("major_category").isin(NON_PRODUCTIVE)
    shape_counts = (
        with_categories(layer, "puc", use_codes)
        .groupBy("parcel_no")
        .agg(
            F.count_if(F.col("puc").isNull()).alias("uncoded_shapes"),
            F.count_if(is_productive()).alias("productive_shapes"),
            F.bool_or(is_excluded).alias("has_excluded_shape"),
        )
    )
    roll_counts = (
        roll.filter("parcel_no IS NOT NULL")
        .groupBy("parcel_no")
        .agg(F.count("*").alias("roll_rows"))
    )
    # A parcel with no shape falls back to its own use code, so treat it as having one uncoded shape.
    parcel_counts = roll_counts.join(shape_counts, "parcel_no", "left").fillna(
        {"uncoded_shapes": 1, "productive_shapes": 0}
    )
    zip_counts = (
        clean_zip_codes(zip_codes).groupBy("zip").agg(F.count("*").alias("zip_rows"))
    )

    projected = verified.select(
        "parcel_no", "property_use_code", "tax_2023", trimmed("situs_zip").alias("zip")
    )
    categorized = with_categories(
        salted_join(projected, parcel_counts, "parcel_no"),
        "property_use_code",
        use_codes,
    )
    retained_shape_count = F.col("productive_shapes") + F.when(
        is_productive(), F.col("uncoded_shapes")
    ).otherwise(0)
    output_rows = F.coalesce(
        F.col("roll_rows") * F.col("zip_rows") * retained_shape_count, F.lit(0)
    )
    outcome = (
        F.when(F.col("roll_rows").isNull(), "not_on_roll")
        .when(F.col("zip_rows").isNull(), "bad_zip")
        .when(output_rows == 1, "kept")
        .when(output_rows > 1, "multiplied")
        .when(
            F.col("has_excluded_shape") | (is_excluded & (F.col("uncoded_shapes") > 0)),
            "non_productive",
        )
        .otherwise("no_category")
    )
    return (
        join_lookup(categorized, zip_counts, ["zip"])
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum(output_rows).alias("output_rows"),
            F.expr("sum(coalesce(double(tax_2023), 0)) AS total_tax"),
        )
    )


def find_skewed_keys(
    keys_by_kind: Mapping[str, DataFrame], share: float = SKEWED_KEY_SHARE
) -> DataFrame:
    """Return the keys that make up roughly `share` or more of each single-column DataFrame, with estimated counts.

    Each task maintains one fixed-size frequent-items sketch, so the raw keys are never shuffled.
    """

    def estimate_top_keys(kind: str, keys: DataFrame) -> DataFrame:
        sketch_df = (
            keys.toDF("key")
            .dropna()
            .selectExpr(
                f"approx_top_k(key, {int(2 / share)}, {SKETCH_COUNTERS}) AS top",
                "count(*) AS total_count",
            )
        )
        top_keys = F.inline("top").alias("key_text", "estimated_count")
        return sketch_df.select(F.lit(kind).alias("kind"), top_keys, "total_count")

    candidates = reduce(
        DataFrame.union,
        (estimate_top_keys(kind, keys) for kind, keys in keys_by_kind.items()),
    )
    return candidates.filter(F.col("estimated_count") >= share * F.col("total_count"))


def source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows per parcel number in each of the five sources."""
    roll, extract, scraped, layer, tracts = read_tables(
        spark,
        tables_dir,
        "assessor_roll",
        "treasurer_extract",
        "scraped_taxes",
        "parcel_layer",
        "census_tracts",
    )
    return count_parcels_by_source(
        {
            "roll_rows": clean_roll(roll).select("parcel_no"),
            "treasurer_rows": filter_by_record_type(tag_records(extract), MAIN).select(
                parcel_number()
            ),
            "scraped_rows": scraped.select("parcel_no"),
            "layer_rows": layer.select("apn"),
            "tract_rows": tracts.select("apn"),
        }
    )


def categorize_loss_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down by cause the rows and tax amounts that the final table drops or duplicates."""
    layer, zip_codes = read_tables(spark, tables_dir, "parcel_layer", "zip_codes")
    verified = load_flagged(spark, tables_dir)
    roll = load_roll(spark, tables_dir)
    return compute_loss_funnel(
        verified,
        roll,
        select_layer_attributes(layer),
        zip_codes,
        load_use_codes(spark, tables_dir),
    )


def approx_dominant_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the accounts, owners and ZIPs that make up 1% or more of a source, such as catch-all parcel numbers."""
    extract, pages, roll = read_tables(
        spark, tables_dir, "treasurer_extract", "bill_pages", "assessor_roll"
    )
    return find_skewed_keys(
        {
            "treasurer_parcel": tag_records(extract).select(parcel_key()),
            "fetched_parcel": pages.select("parcel_no"),
            "owner": roll.select("owners_name"),
            "zip": roll.select("situs_zip"),
        }
    )
