"""Streaming job that maintains the current roll from the assessor's CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.plans.roll import clean_roll
from levybook.runtime import cached, collect_bounded
from levybook.sources import filesystem
from levybook.sources.batches import PartitionedTable
from levybook.sources.files import csv_writer
from levybook.sources.office_csv import MAX_SPLITS, read_office_csv
from levybook.sources.tables import (
    ROLL_COLUMNS,
    read_rebalanced_table,
    cast_to_table_schema,
)
from levybook.streaming.jobs import (
    BOOK_BUCKETS,
    StreamJob,
    book_partition_sql,
    inbox_reader,
    replay_as_stream,
)

CURRENT_COLUMNS = [
    "row_id",
    "situs_zip",
    "owners_name",
    "property_use_code",
    "acres_clean",
]
CURRENT_SCHEMA = (
    "parcel_no string, row_id bigint, situs_zip string, owners_name string, property_use_code string, "
    "acres_clean double, version_count bigint"
)
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
IDS_PER_BATCH = 1 << 40


def follow_roll(
    spark: SparkSession, inbox: str, output: str, num_buckets: int = BOOK_BUCKETS
) -> StreamJob:
    """Build a job that upserts each parcel's cleaned row with the highest `row_id`, regardless of arrival order.

    The office's own files have no `row_id`, so their rows are ordered by arrival, then by file name and line.
    Files are read in parallel, each using its own header. A file missing a roll column fails the stream.
    """
    table = PartitionedTable(
        spark, f"{output}/parcels", CURRENT_SCHEMA, book_partition_sql(num_buckets)
    )

    def upsert_batch(files_df: DataFrame, batch_id: int) -> None:
        if paths := [
            filesystem.escape_glob(file.path)
            for file in collect_bounded(files_df, MAX_SPLITS, "files")
        ]:
            raw_df = read_office_csv(
                spark,
                paths,
                range((batch_id + 1) * IDS_PER_BATCH, (batch_id + 2) * IDS_PER_BATCH),
            )
            roll_df = clean_roll(
                cast_to_table_schema(raw_df, "assessor_roll", ["row_id", *ROLL_COLUMNS])
            )
            versions_df = roll_df.selectExpr(
                "parcel_no", *CURRENT_COLUMNS, "1L AS version_count"
            )
            with cached(versions_df.filter("parcel_no IS NOT NULL")) as updates_df:
                table.merge(updates_df, batch_id, _get_latest_versions)

    files_df = inbox_reader(spark).format("binaryFile").schema(FILE_SCHEMA).load(inbox)
    return StreamJob(
        files_df.filter("length > 0").select("path"), upsert_batch, table.read, output
    )


def stream_roll_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the roll as CSV files, applying late corrections, and return each parcel's current row."""
    return replay_as_stream(
        read_rebalanced_table(spark, tables_dir, "assessor_roll"),
        "row_id",
        csv_writer,
        partial(follow_roll, spark),
    )


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    latest_row = F.max_by(F.struct(*CURRENT_COLUMNS), "row_id").alias("row")
    latest_df = versions_df.groupBy("parcel_no").agg(
        latest_row, F.sum("version_count").alias("version_count")
    )
    return latest_df.select("parcel_no", "row.*", "version_count")
