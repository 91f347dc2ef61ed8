"""Build the final table: verified taxes for productive parcels, with land use, city, legal class and tract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.text import trimmed, nullify_empty_strings
from levybook.operators.skew import JoinSide, broadcast_or_salted_join, salted_join_all
from levybook.plans.layer import select_layer_attributes, get_latest_shapes
from levybook.plans.roll import current_parcels, legal_class, load_roll
from levybook.plans.tracts import get_parcel_tracts
from levybook.plans.use_codes import (
    UseCodes,
    is_productive,
    load_use_codes,
    with_categories,
)
from levybook.plans.validation import load_flagged, treasurer_tax_validation
from levybook.runtime import (
    materialize_and_count,
    run_concurrently,
    create_scratch_folder,
)
from levybook.sources.files import store_csv
from levybook.sources.tables import read_table, read_tables

UNDECIDED_CATEGORY = "TBD"
CATCH_ALL_CATEGORY = "Other"
DESCRIPTIVE_COLUMNS = [
    "legal_class",
    "city",
    "minor_category",
    "major_category",
    "tractce",
]


def clean_zip_codes(zip_codes: DataFrame) -> DataFrame:
    """Trim `zip` and drop the rows where it is missing."""
    return zip_codes.withColumn("zip", trimmed("zip")).filter("zip IS NOT NULL")


def categorize(
    verified: DataFrame,
    roll: DataFrame,
    layer: DataFrame,
    zip_codes: DataFrame,
    census_tracts: DataFrame,
    use_codes: UseCodes,
) -> DataFrame:
    """Enrich verified rows from the roll and the newer map layer, then filter to productive land.

    Rows with no match in the roll or the ZIP list are dropped. The output has one row per matching roll row,
    shape and ZIP entry, so duplicate join keys cause fan-out; `audits.coverage` accounts for both effects.
    `verified`, `roll` and `layer` are read twice and should be plain scans.
    """
    join_sides = [
        JoinSide(roll.select("parcel_no", "situs_city", legal_class()), "inner"),
        JoinSide(layer.select("parcel_no", "puc", "city"), "left"),
        JoinSide(get_parcel_tracts(census_tracts), "left", repeats=False),
    ]
    enriched, zips_and_count = run_concurrently(
        verified.sparkSession,
        lambda: salted_join_all(verified, "parcel_no", *join_sides),
        lambda: materialize_and_count(clean_zip_codes(zip_codes).select("zip")),
    )
    joined = broadcast_or_salted_join(
        enriched.withColumn("zip", trimmed("situs_zip")),
        *zips_and_count,
        ["zip"],
        "inner",
    )
    return _filter_productive(joined, use_codes).selectExpr(
        *verified.columns, *DESCRIPTIVE_COLUMNS
    )


def categorize_unique_parcels(
    verified: DataFrame,
    roll: DataFrame,
    parcel_layer: DataFrame,
    census_tracts: DataFrame,
    use_codes: UseCodes,
) -> DataFrame:
    """Like `categorize`, but with no ZIP filter and one row per productive parcel, to avoid double counting.

    Each parcel uses its latest roll row, its latest shape, and its highest amount that the treasurer doesn't
    contradict, falling back to its highest overall. All sources are deduplicated by parcel before the joins.
    """
    amounts_by_parcel = verified.filter(
        "parcel_no IS NOT NULL AND tax_2023 IS NOT NULL"
    ).groupBy("parcel_no")
    taxes = amounts_by_parcel.agg(
        F.expr("max(struct(treasurer_verified, double(tax_2023) AS tax)) AS best")
    )
    parcels = (
        current_parcels(
            roll,
            "situs_zip",
            "situs_city",
            "property_use_code",
            "acres_clean",
            legal_class(),
        )
        .join(taxes.select("parcel_no", "best.*"), "parcel_no")
        .join(get_latest_shapes(parcel_layer), "parcel_no", "left")
        .join(
            get_parcel_tracts(census_tracts.dropna(), merge_repeats=True),
            "parcel_no",
            "left",
        )
        .withColumn("tax_per_acre", F.try_divide("tax", "acres_clean"))
    )
    measures = ["acres_clean", "tax", "tax_per_acre", "treasurer_verified"]
    productive = _filter_productive(parcels, use_codes)
    return productive.select(
        "parcel_no", "situs_zip", "property_use_code", *measures, *DESCRIPTIVE_COLUMNS
    )


def load_categorized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the final table from the source tables, omitting the per-levy totals that reports don't need."""
    layer, zip_codes, tracts = read_tables(
        spark, tables_dir, "parcel_layer", "zip_codes", "census_tracts"
    )
    return categorize(
        load_flagged(spark, tables_dir),
        load_roll(spark, tables_dir),
        select_layer_attributes(layer),
        zip_codes,
        nullify_empty_strings(tracts),
        load_use_codes(spark, tables_dir),
    )


def parcel_tax_categorize(
    spark: SparkSession, tables_dir: str, single_file: bool = False
) -> DataFrame:
    """Build the final table and write it as CSV with a header, for spreadsheets and mapping tools."""
    scratch_dir = create_scratch_folder(spark, "categorize")
    verified, zip_codes, tracts, roll, use_codes = run_concurrently(
        spark,
        lambda: treasurer_tax_validation(spark, tables_dir),
        lambda: store_csv(
            read_table(spark, tables_dir, "zip_codes"), f"{scratch_dir}/zip_codes"
        ).rows,
        lambda: store_csv(
            read_table(spark, tables_dir, "census_tracts"),
            f"{scratch_dir}/census_tracts",
        ).rows,
        lambda: load_roll(spark, tables_dir),
        lambda: load_use_codes(spark, tables_dir),
    )
    layer = select_layer_attributes(read_table(spark, tables_dir, "parcel_layer"))
    categorized = categorize(verified, roll, layer, zip_codes, tracts, use_codes)
    return store_csv(categorized, f"{scratch_dir}/categorized", single_file).rows


def parcel_tax_single_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the final table with exactly one row per taxed, productive parcel, to avoid double counting."""
    layer, tracts = read_tables(spark, tables_dir, "parcel_layer", "census_tracts")
    verified = load_flagged(spark, tables_dir)
    roll = load_roll(spark, tables_dir)
    return categorize_unique_parcels(
        verified,
        roll,
        layer,
        nullify_empty_strings(tracts),
        load_use_codes(spark, tables_dir),
    )


def _filter_productive(df: DataFrame, use_codes: UseCodes) -> DataFrame:
    """Add categories and filter to productive land, preferring the map layer's use code and city when present."""
    overrides = {
        "property_use_code": F.coalesce("puc", "property_use_code"),
        "city": F.coalesce("city", "situs_city"),
    }
    productive = with_categories(
        df.withColumns(overrides), "property_use_code", use_codes
    ).filter(is_productive())
    return productive.replace(UNDECIDED_CATEGORY, CATCH_ALL_CATEGORY, "major_category")
