"""Ingest the assessor's roll from raw CSV shards and derive `parcel_no`, the join key for other sources."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.numbers import number
from levybook.functions.text import pad_digits, nullify_empty_strings, zip5
from levybook.operators.keys import latest_per_key
from levybook.runtime import create_scratch_folder, work_folder
from levybook.sources.deliveries import Delivery
from levybook.sources.files import WriteResult, store_parquet
from levybook.sources.tables import read_rebalanced_table, read_table

log = logging.getLogger(__name__)

PARCEL_RECORD_TYPE = 100
SQUARE_FEET_PER_ACRE = 43560
# The roll's `acres` column holds thousandths of a square foot.
UNITS_PER_SQUARE_FOOT = 1000


def is_parcel_record() -> Column:
    """Check whether a raw row is a parcel record. Shards also hold trailers, and the type may be '0100' or '100.0'."""
    record_type = F.col("record_type")
    return record_type.eqNullSafe(str(PARCEL_RECORD_TYPE)) | number(
        record_type
    ).eqNullSafe(PARCEL_RECORD_TYPE)


def standardize_roll(raw_roll: DataFrame) -> DataFrame:
    """Filter to parcel records, restore leading zeros stripped by spreadsheets, and derive `parcel_no` and acreage.

    Book, map and use code are padded or truncated to a fixed width. An item may include a split letter or a
    fourth digit and is never truncated. `parcel_no` is null if any of its components is null.
    """
    padded_columns = {
        "book": F.lpad("book", 3, "0"),
        "map": F.lpad("map", 2, "0"),
        "item": pad_digits("item", 3),
        "property_use_code": F.lpad("property_use_code", 4, "0"),
        "situs_zip": zip5("situs_zip"),
    }
    derived_columns = {
        "property_use_code_major": F.substring("property_use_code", 1, 2),
        "parcel_no": F.concat("book", "map", "item"),
        "acres_clean": number("acres") / SQUARE_FEET_PER_ACRE / UNITS_PER_SQUARE_FOOT,
    }
    parcels = nullify_empty_strings(raw_roll.filter(is_parcel_record()).drop("shard"))
    return parcels.withColumns(padded_columns).withColumns(derived_columns)


def clean_roll(raw_roll: DataFrame) -> DataFrame:
    """Standardize the roll and drop rows with no use code, which are parent parcels retired by a split."""
    return standardize_roll(raw_roll.filter("property_use_code != ''"))


def current_parcels(roll: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `columns` from each parcel's latest row by `row_id`, since corrections arrive in later rows."""
    parcels = roll.filter("parcel_no IS NOT NULL").select(
        "parcel_no", F.col("row_id").alias("_order"), *columns
    )
    return latest_per_key(parcels, ["parcel_no"], ["_order"], parcels.columns[2:])


def legal_class() -> Column:
    """Concatenate the land's first legal class and its percentage of the value, such as '3.100'."""
    return F.concat("land_1st", F.lit("."), "land_ratio_1st").alias("legal_class")


def market_value() -> Column:
    """Return the full cash value of land plus improvements in dollars; null if either is unparseable."""
    return number("land_full_cash_value") + number("imp_full_cash_value")


def ingest_roll(delivery: Delivery, output_path: str) -> WriteResult:
    """Clean the assessor's CSV shards and write them as one Parquet table."""
    result = store_parquet(clean_roll(delivery.read("assessor_roll")), output_path)
    log.info("cleaned roll: %d rows", result.row_count)
    return result


def load_roll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the roll from its source table and clean it."""
    return clean_roll(read_table(spark, tables_dir, "assessor_roll"))


def assessor_roll_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the roll from its CSV shards, clean it and write it as Parquet."""
    with work_folder(spark, "shards") as shards_dir:
        delivery = Delivery(spark, shards_dir)
        delivery.write(
            "assessor_roll", read_rebalanced_table(spark, tables_dir, "assessor_roll")
        )
        return ingest_roll(
            delivery, f"{create_scratch_folder(spark, 'roll')}/roll"
        ).rows
