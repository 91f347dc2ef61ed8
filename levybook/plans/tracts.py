"""Map parcels to census tracts. Joining a boundary parcel to every tract it spans would double-count its tax."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.operators.keys import drop_ambiguous_keys
from levybook.sources.tables import read_table


def get_parcel_tracts(
    census_tracts: DataFrame, merge_repeats: bool = False
) -> DataFrame:
    """Return the `tractce` of each `parcel_no` with one row, or with one distinct tract if `merge_repeats` is set."""
    unambiguous = drop_ambiguous_keys(
        census_tracts, "apn", "tractce", distinct_values=merge_repeats
    )
    return unambiguous.withColumnRenamed("apn", "parcel_no")


def find_ambiguous_parcels(census_tracts: DataFrame) -> DataFrame:
    """Return the parcels that `get_parcel_tracts` drops. `conflict` distinguishes boundary parcels from duplicates."""
    pair_counts = (
        census_tracts.filter("apn IS NOT NULL").groupBy("apn", "tractce").count()
    )
    return (
        pair_counts.groupBy("apn")
        .agg(
            F.sum("count").alias("row_count"),
            F.sort_array(F.collect_list("tractce")).alias("codes"),
        )
        .filter("row_count > 1")
        .selectExpr(
            "apn",
            "row_count",
            "bigint(size(codes)) AS tract_count",
            "if(size(codes) > 0, array_join(codes, ','), NULL) AS tracts",
            "size(codes) > 1 AS conflict",
        )
    )


def unambiguous_parcel_tracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the parcel-to-tract lookup, excluding parcels that appear more than once."""
    return get_parcel_tracts(read_table(spark, tables_dir, "census_tracts"))


def ambiguous_tract_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report parcels that are not assigned a tract because they appear more than once."""
    return find_ambiguous_parcels(read_table(spark, tables_dir, "census_tracts"))
