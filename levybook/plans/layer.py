"""Ingest the parcel map's attribute table, which is newer than the roll and so overrides its use codes and cities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.text import nullify_empty_strings
from levybook.operators.keys import latest_per_key
from levybook.operators.skew import salted_join
from levybook.plans.roll import clean_roll
from levybook.runtime import (
    with_join_hint,
    materialize_and_count,
    create_scratch_folder,
)
from levybook.sources.batches import KeyedTable
from levybook.sources.files import WriteResult, store_csv, store_parquet
from levybook.sources.shapefile import read_attributes
from levybook.sources.tables import read_rebalanced_table, read_table

LAYER_ATTRIBUTES = ["apn", "puc", "city", "zipcode"]


def select_layer_attributes(parcel_layer: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `parcel_no`, `puc` (the use code), `city` and `zipcode` for each shape. Empty strings become null."""
    attributes = parcel_layer.select(*LAYER_ATTRIBUTES, *extra_columns)
    return nullify_empty_strings(attributes).withColumnRenamed("apn", "parcel_no")


def ingest_layer(
    parcel_layer: DataFrame, output_path: str, single_file: bool = False
) -> WriteResult:
    """Write the attributes that downstream jobs need as CSV with a header."""
    return store_csv(select_layer_attributes(parcel_layer), output_path, single_file)


def ingest_shapefiles(
    spark: SparkSession, paths: Sequence[str], output_path: str
) -> WriteResult:
    """Write shapefile attributes as Parquet, including each shape's ID and its source table's `encoding`."""
    shapes = select_layer_attributes(
        read_attributes(spark, paths, ["objectid", *LAYER_ATTRIBUTES]),
        "encoding",
        "objectid",
    )
    return store_parquet(
        shapes.selectExpr("bigint(objectid) AS objectid", *shapes.columns[:-1]),
        output_path,
    )


def get_latest_shapes(parcel_layer: DataFrame) -> DataFrame:
    """Return the `puc` and `city` of each parcel's latest shape by `objectid`."""
    shapes = select_layer_attributes(parcel_layer, "objectid").filter(
        "parcel_no IS NOT NULL"
    )
    return latest_per_key(shapes, ["parcel_no"], ["objectid"], ["puc", "city"])


def compare_with_layer(roll: DataFrame, parcel_layer: DataFrame) -> DataFrame:
    """Return each roll row's use code and city before and after applying its latest shape, with change flags."""
    new_code = F.coalesce("puc", "property_use_code")
    new_city = F.coalesce("city", "situs_city")
    roll_attributes = roll.select(
        "row_id", "parcel_no", "property_use_code", "situs_city"
    )
    return salted_join(
        roll_attributes, get_latest_shapes(parcel_layer), "parcel_no"
    ).select(
        "row_id",
        "parcel_no",
        F.col("property_use_code").alias("old_use_code"),
        new_code.alias("property_use_code"),
        (~new_code.eqNullSafe(F.col("property_use_code"))).alias("code_changed"),
        F.col("situs_city").alias("old_city"),
        new_city.alias("city"),
        (~new_city.eqNullSafe(F.col("situs_city"))).alias("city_changed"),
    )


def merge_layer_into_roll(roll_table: KeyedTable, parcel_layer: DataFrame) -> DataFrame:
    """Upsert the layer's use codes and cities into the roll table, and return the comparison for every row.

    Only changed rows are written, so merging the same layer again writes no rows.
    """
    roll = roll_table.read()
    is_changed = F.expr("code_changed OR city_changed")
    comparison, change_count = materialize_and_count(
        compare_with_layer(roll, parcel_layer), is_changed
    )
    changes = comparison.filter(is_changed).selectExpr(
        "row_id", "property_use_code", "city AS situs_city"
    )
    updated = roll.drop("property_use_code", "situs_city").join(
        with_join_hint(changes, change_count), "row_id"
    )
    roll_table.upsert(updated, roll_table.next_batch_id())
    return comparison


def parcel_layer_ingest(
    spark: SparkSession, tables_dir: str, single_file: bool = False
) -> DataFrame:
    """Write each shape's parcel number, use code, city and ZIP."""
    output_path = f"{create_scratch_folder(spark, 'layer')}/layer"
    return ingest_layer(
        read_table(spark, tables_dir, "parcel_layer"), output_path, single_file
    ).rows


def use_code_city_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned roll, merge in the map layer's newer use codes and cities, and flag the changes."""
    roll = clean_roll(read_rebalanced_table(spark, tables_dir, "assessor_roll"))
    roll_table = KeyedTable(
        spark, create_scratch_folder(spark, "roll"), roll.schema.toDDL(), ["row_id"]
    )
    roll_table.upsert(roll, 0)
    return merge_layer_into_roll(
        roll_table, read_table(spark, tables_dir, "parcel_layer")
    )
