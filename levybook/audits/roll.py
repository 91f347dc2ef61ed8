"""Data quality checks for the assessor's roll."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.numbers import number
from levybook.functions.text import tidied
from levybook.operators.ordering import ordered_scan
from levybook.operators.skew import salted_join
from levybook.plans.roll import (
    current_parcels,
    is_parcel_record,
    load_roll,
    standardize_roll,
)
from levybook.runtime import create_scratch_folder
from levybook.sources.files import rebalance_scan, store_parquet
from levybook.sources.tables import ROLL_COLUMNS, read_table, table_path

DROP_REASONS = ["record_type", "no_use_code"]
ACRES_TOLERANCE = 0.001


def find_invalid_rows(raw_roll: DataFrame) -> DataFrame:
    """Return each raw row once per `reason` that cleaning would drop it (`dropped`) or silently corrupt it."""
    failure_conditions = {
        "no_use_code": F.expr("nvl(property_use_code, '') = ''"),
        "bad_use_code": F.col("property_use_code").rlike("[^0-9]"),
        "no_parcel_no": F.expr("'' IN (nvl(book, ''), nvl(map, ''), nvl(item, ''))"),
        "truncated": F.expr(
            "length(book) > 3 OR length(map) > 2 OR length(property_use_code) > 4"
        ),
        "bad_acres": F.coalesce(number("acres"), F.lit(0)) <= 0,
    }
    reasons = F.concat_ws(
        " ",
        *(
            F.when(condition, reason)
            for reason, condition in failure_conditions.items()
        ),
    )
    return (
        raw_roll.withColumn(
            "reason", F.when(is_parcel_record(), reasons).otherwise("record_type")
        )
        .filter("reason != ''")
        .withColumn("reason", F.explode(F.split("reason", " ")))
        .withColumn("dropped", F.col("reason").isin(DROP_REASONS))
    )


def find_duplicate_parcels(roll: DataFrame) -> DataFrame:
    """Return parcel numbers with multiple rows. `conflict` flags those whose owners or use codes differ."""
    parcels = roll.filter("parcel_no IS NOT NULL").select(
        "parcel_no", "row_id", "owners_name", "property_use_code"
    )
    duplicate_keys = parcels.groupBy("parcel_no").count().filter("count > 1")
    # Duplicates are rare, so filter to them before running the expensive distinct counts.
    return (
        salted_join(parcels, duplicate_keys, "parcel_no", "semi")
        .groupBy("parcel_no")
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count_distinct("owners_name").alias("owner_count"),
            F.count_distinct("property_use_code").alias("code_count"),
            F.expr("owner_count > 1 OR code_count > 1 AS conflict"),
            F.max_by("owners_name", "row_id").alias("latest_owner"),
        )
    )


def find_corrected_fields(roll: DataFrame) -> DataFrame:
    """Diff each row against its parcel's previous row, returning the old and new value of each changed `field`."""
    row_keys = roll.filter("parcel_no IS NOT NULL").select("parcel_no", "row_id")
    duplicates = salted_join(
        row_keys,
        row_keys.groupBy("parcel_no").count().filter("count > 1"),
        "parcel_no",
        "semi",
    )
    corrections = ordered_scan(
        duplicates, ["parcel_no"], ["row_id"], lags=["row_id"]
    ).dropna(subset="previous_row_id")
    paired_row_ids = corrections.selectExpr(
        "row_id AS correction", "explode(array(previous_row_id, row_id)) AS row_id"
    )
    return (
        roll.join(paired_row_ids, "row_id")
        .groupBy("parcel_no", "correction")
        .agg(
            F.max("row_id").alias("row_id"),
            F.min_by(F.array(ROLL_COLUMNS), "row_id").alias("old_value"),
            F.max_by(F.array(ROLL_COLUMNS), "row_id").alias("new_value"),
            F.lit(ROLL_COLUMNS).alias("field"),
        )
        .select(
            "parcel_no",
            "row_id",
            F.inline(F.arrays_zip("field", "old_value", "new_value")),
        )
        .filter("NOT old_value <=> new_value")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, blank, numeric and distinct counts, and the most frequent value, for each string column.

    All columns are counted in a single scan, and each distinct value is then evaluated only once.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    values = df.selectExpr(
        f"posexplode(array({', '.join(f'`{name}`' for name in string_columns)})) AS (index, value)"
    )
    placeholders = df.sparkSession.range(
        len(string_columns), numPartitions=1
    ).selectExpr("int(id)", "string(NULL)", "0L")
    # A null placeholder with a zero count ensures each column gets a row even if the input is empty.
    value_counts = (
        values.groupBy("index", "value")
        .agg(F.count("*").alias("n"))
        .union(placeholders)
    )
    profiles = value_counts.groupBy("index").agg(
        F.expr("sum(if(value IS NULL, n, 0)) AS null_count"),
        F.expr("sum(if(trim(value) = '', n, 0)) AS blank_count"),
        F.sum(F.when(number("value").isNotNull(), F.col("n")).otherwise(0)).alias(
            "number_count"
        ),
        F.expr("count(value) AS distinct_count"),
        F.expr("max(length(value)) AS max_length"),
        F.expr(
            "min_by(value, struct(-n, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
        ),
        F.expr("max(if(value IS NULL, 0, n)) AS top_count"),
    )
    return profiles.select(
        F.get(F.lit(string_columns), "index").alias("column_name"),
        *profiles.columns[1:],
    )


def match_splits_to_parents(raw_roll: DataFrame) -> DataFrame:
    """Summarize each split's child parcels alongside their parent. An 'active' parent means double-counted land."""
    parcels = standardize_roll(raw_roll).filter(
        F.col("parcel_no").rlike(r"^[0-9]{8}[A-Za-z]?\z")
    )
    latest_parcels = current_parcels(
        parcels.withColumn("parcel_no", F.upper("parcel_no")),
        "property_use_code",
        "acres_clean",
    )
    parent_state = "if(property_use_code IS NULL, 'retired', 'active')"
    return (
        latest_parcels.selectExpr("*", "nullif(substring(parcel_no, 9), '') AS letter")
        .groupBy(F.substring("parcel_no", 1, 8).alias("base_no"))
        .agg(
            F.expr("count(letter) AS piece_count"),
            F.expr("array_join(sort_array(collect_list(letter)), '') AS letters"),
            F.expr("sum(acres_clean) FILTER (WHERE letter IS NOT NULL) AS piece_acres"),
            F.expr(
                f"nvl(max({parent_state}) FILTER (WHERE letter IS NULL), 'missing') AS parent_state"
            ),
            F.expr("max(acres_clean) FILTER (WHERE letter IS NULL) AS parent_acres"),
        )
        .filter("piece_count > 0")
    )


def find_changes_since_scrape(scraped: DataFrame, roll: DataFrame) -> DataFrame:
    """Count, per parcel and `field`, the scraped rows that no longer match the parcel's latest roll row."""
    latest_parcels = current_parcels(
        roll,
        "row_id",
        tidied("owners_name").alias("owner"),
        F.col("property_use_code").alias("code"),
        F.col("acres_clean").alias("acres"),
    )
    scraped_acres = number("acres_clean")
    roll_acres = F.col("acres")
    change_conditions = {
        "owners_name": ~tidied("owners_name").eqNullSafe(F.col("owner")),
        "property_use_code": ~F.col("property_use_code").eqNullSafe(F.col("code")),
        "acres_clean": F.coalesce(
            F.abs(scraped_acres - roll_acres) > ACRES_TOLERANCE,
            ~scraped_acres.eqNullSafe(roll_acres),
        ),
    }
    return (
        salted_join(
            scraped.select("parcel_no", *change_conditions),
            latest_parcels,
            "parcel_no",
            "inner",
        )
        .groupBy("parcel_no", "row_id")
        .agg(
            F.count("*").alias("scraped_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in change_conditions.items()
            ),
        )
        .unpivot(
            ["parcel_no", "row_id", "scraped_rows"],
            list(change_conditions),
            "field",
            "stale_rows",
        )
        .filter("stale_rows > 0")
        .select("parcel_no", "field", "row_id", "stale_rows", "scraped_rows")
    )


def assessor_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine invalid roll rows in full, to be sent back to the assessor, and return their failure reasons."""
    invalid_rows = find_invalid_rows(_read_raw_roll(spark, tables_dir))
    quarantined = store_parquet(
        invalid_rows, f"{create_scratch_folder(spark, 'quarantine')}/roll"
    )
    return quarantined.rows.select("row_id", "reason", "shard", "dropped")


def parcel_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return duplicate parcel numbers in the cleaned roll, which would cause join fan-out."""
    return find_duplicate_parcels(load_roll(spark, tables_dir))


def roll_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the old and new value of each field changed by the assessor's late corrections."""
    return find_corrected_fields(load_roll(spark, tables_dir))


def roll_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every string column of the raw roll to surface potential ingestion problems."""
    return profile_columns(rebalance_scan(_read_raw_roll(spark, tables_dir), "row_id"))


def split_parcel_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return split parcels with their children's suffix letters and total acreage, and the parent's status."""
    return match_splits_to_parents(read_table(spark, tables_dir, "assessor_roll"))


def roll_changes_since_scrape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return parcels whose owner, use code or acreage has changed on the roll since they were scraped."""
    return find_changes_since_scrape(
        read_table(spark, tables_dir, "scraped_taxes"), load_roll(spark, tables_dir)
    )


def _read_raw_roll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the roll with its source schema, including any unexpected columns."""
    return spark.read.parquet(table_path(tables_dir, "assessor_roll"))
