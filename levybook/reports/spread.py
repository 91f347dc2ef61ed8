"""Reports on the distribution of tax per acre. All transforms take the output of `consolidate.taxed_rows`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.operators.clipping import sigma_clip
from levybook.operators.keys import join_lookup, top_n_per_key
from levybook.operators.ordering import exact_quantiles, ordered_scan
from levybook.plans.consolidate import load_taxed_rows

SUMMARY_QUANTILES = {
    "lowest": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "highest": 1.0,
}
FENCE_FACTOR = 1.5
# Tolerance so that rounding error does not flag values that lie exactly on a fence.
FENCE_MARGIN = 0.001
LEGEND_PERCENTS = (5, 25, 50, 75, 95, 99)
# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def get_top_parcels(taxed_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` parcels in each ZIP, ranked by each parcel's maximum tax per acre."""
    by_parcel = taxed_df.filter("parcel_no IS NOT NULL").groupBy(
        "situs_zip", "parcel_no"
    )
    max_per_parcel = by_parcel.agg(F.max("tax_per_acre").alias("tax_per_acre"))
    ranked = top_n_per_key(
        max_per_parcel, ["situs_zip"], [F.desc("tax_per_acre"), "parcel_no"], count
    )
    return ranked.select("situs_zip", "place", "parcel_no", "tax_per_acre")


def find_outliers(taxed_df: DataFrame) -> DataFrame:
    """Return rows outside the Tukey fences of their use group, with `side` set to 'low' or 'high'."""
    group_col = "property_use_code_major"
    quartiles = exact_quantiles(
        taxed_df, [group_col], "tax_per_acre", {"q1": 0.25, "q3": 0.75}
    )
    value = F.col("tax_per_acre")
    q1 = F.col("q1")
    q3 = F.col("q3")
    whisker = FENCE_FACTOR * (q3 - q1)
    side = F.when(value < q1 - whisker - FENCE_MARGIN, "low").when(
        value > q3 + whisker + FENCE_MARGIN, "high"
    )
    return (
        join_lookup(taxed_df, quartiles, [group_col], "inner")
        .select("parcel_no", "situs_zip", group_col, value, q1, q3, side.alias("side"))
        .filter("side IS NOT NULL")
    )


def compute_concentration_curve(taxed_df: DataFrame) -> DataFrame:
    """Compute cumulative tax at each percent of acreage, by descending tax per acre. Boundary rows are prorated."""
    segments = taxed_df.groupBy((-F.col("tax_per_acre")).alias("rank")).agg(
        F.sum("acres").alias("acres"), F.sum("tax").alias("tax")
    )
    start = "floor(100 * (running_acres - acres) / total_acres)"
    end = "ceil(100 * running_acres / total_acres)"
    # The curve is concave, so it is the lower envelope of the lines through its segments. Also evaluating each
    # segment at the adjacent percents and taking the minimum makes the result robust to rounding error.
    return (
        ordered_scan(segments, [], ["rank"], sums=["acres", "tax"])
        .selectExpr(
            "*",
            f"explode(sequence(int(greatest({start}, 1)), int(least({end}, 100)))) AS land_percent",
        )
        .filter("land_percent > 0")
        .selectExpr("*", "total_acres * (land_percent / 100) AS land")
        .groupBy("land_percent")
        .agg(
            F.expr("max(land) AS acres"),
            F.expr(
                "min(running_tax + (land - running_acres) / acres * tax) AS on_curve"
            ),
            F.expr("max(total_tax) AS total_tax"),
        )
        .selectExpr(
            "land_percent",
            "acres",
            "least(greatest(on_curve, total_tax * (land_percent / 100)), total_tax) AS tax",
            "try_divide(tax, total_tax) AS tax_share",
        )
    )


def estimate_legend_breaks(
    taxed_df: DataFrame, percents: Sequence[int] = LEGEND_PERCENTS
) -> DataFrame:
    """Estimate percentiles of tax per acre for each ZIP (`level` 'zip') and the county ('all') in a single scan."""
    estimates = F.percentile_approx(
        "tax_per_acre", [percent / 100 for percent in percents], SKETCH_ACCURACY
    )
    rollup_df = taxed_df.rollup("situs_zip").agg(
        F.expr("if(grouping(situs_zip) = 1, 'all', 'zip') AS level"),
        F.count("*").alias("row_count"),
        F.map_from_arrays(F.lit(list(percents)), estimates).alias("breaks"),
    )
    exploded_df = rollup_df.select(
        "*", F.explode("breaks").alias("percent", "tax_per_acre")
    )
    return exploded_df.select(
        "level", "situs_zip", "percent", "row_count", "tax_per_acre"
    )


def top_parcels_per_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten parcels with the highest tax per acre in each ZIP."""
    return get_top_parcels(load_taxed_rows(spark, tables_dir))


def tax_per_acre_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact minimum, quartiles and maximum of tax per acre for each ZIP and use group."""
    group_cols = ["situs_zip", "property_use_code_major"]
    return exact_quantiles(
        load_taxed_rows(spark, tables_dir),
        group_cols,
        "tax_per_acre",
        SUMMARY_QUANTILES,
    )


def tax_per_acre_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find scraped rows with an outlier tax per acre for their use group, likely from a wrong amount or acreage."""
    return find_outliers(load_taxed_rows(spark, tables_dir))


def tax_concentration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the share of total tax paid on the land with the highest tax per acre."""
    return compute_concentration_curve(load_taxed_rows(spark, tables_dir))


def clipped_tax_per_acre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the sigma-clipped mean tax per acre by ZIP, excluding outliers such as fully billed sliver parcels."""
    return sigma_clip(
        load_taxed_rows(spark, tables_dir), ["situs_zip"], "tax_per_acre"
    ).selectExpr(
        "situs_zip",
        "row_count",
        "kept_count",
        "passes",
        "mean AS clipped_mean",
        "highest AS highest_kept",
    )


def approx_tax_per_acre_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate class breaks of tax per acre for map legends."""
    return estimate_legend_breaks(load_taxed_rows(spark, tables_dir))
