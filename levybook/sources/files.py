"""Readers and writers for CSV, text and Parquet files.

The CSV dialect escapes quotes by doubling them and does not trim, so leading zeros, whitespace, commas,
backslashes and line breaks survive a round trip. Empty strings are read back as null.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from levybook.runtime import estimate_size_bytes, create_local_df
from levybook.sources import filesystem

CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
CSV_READ_OPTIONS = {
    **CSV_QUOTING,
    "header": True,
    "multiLine": True,
    "enforceSchema": False,
}
CSV_WRITE_OPTIONS = {
    **CSV_QUOTING,
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
    "maxRecordsPerFile": 500_000,
}
FULL_ID_RANGE = range(1 << 62)
MIN_SPREAD_BYTES = 2 << 20
MAX_SPREAD_BYTES_PER_CORE = 128 << 20


class WriteResult(NamedTuple):
    """The result of a write: the data as read back, and its row count."""

    rows: DataFrame
    row_count: int


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read CSV written by `csv_writer`, one file per task. Mismatched headers raise an error.

    Without a schema, column names come from the header and all columns are strings.
    """
    return spark.read.options(**CSV_READ_OPTIONS).csv(path, schema=schema)


def csv_writer(df: DataFrame, single_file: bool = False) -> DataFrameWriter:
    """Return an overwrite-mode writer for CSV with a header row.

    With `single_file`, rows are shuffled to one partition, which preserves upstream parallelism.
    """
    if single_file:
        return csv_writer(df.repartition(1)).option("maxRecordsPerFile", 0)
    return df.write.format("csv").mode("overwrite").options(**CSV_WRITE_OPTIONS)


def store_csv(df: DataFrame, path: str, single_file: bool = False) -> WriteResult:
    """Overwrite `path` with CSV, including a header row, and read it back with the schema of `df`."""
    observation = Observation()
    csv_writer(df.observe(observation, F.count("*").alias("rows")), single_file).save(
        path
    )
    return WriteResult(
        read_csv(df.sparkSession, path, df.schema), observation.get["rows"]
    )


def store_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> WriteResult:
    """Overwrite `path` with Parquet and read it back."""
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return WriteResult(
        df.sparkSession.read.schema(df.schema).parquet(path), observation.get["rows"]
    )


def rebalance_scan(scan: DataFrame, by: str) -> DataFrame:
    """Repartition a Parquet scan across all cores if its row groups would occupy fewer than half of them.

    Useful before expensive per-row work on a table written as a single file. Large tables have
    enough row groups and are never repartitioned.
    """
    spark = scan.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if (
        not MIN_SPREAD_BYTES
        <= estimate_size_bytes(scan)
        <= cores * MAX_SPREAD_BYTES_PER_CORE
    ):
        return scan
    files = scan.inputFiles()
    if (
        2 * len(files) >= cores
        or 2 * sum(filesystem.count_row_groups(spark, file) for file in files) >= cores
    ):
        return scan
    return scan.repartition(cores, by)


def with_file_order(
    scan: DataFrame, id_col: str, id_range: range = FULL_ID_RANGE
) -> DataFrame:
    """Add an ID column to a single-folder scan that increases with file name, then position in the file.

    IDs fall within `id_range` and are not consecutive, which avoids a counting pass: each split numbers
    its rows from its byte offset, and cannot contain more rows than bytes.
    """
    file_names = sorted(path.rpartition("/")[2] for path in scan.inputFiles())
    start_ids = id_range[:: len(id_range) // max(len(file_names), 1)]
    offsets = create_local_df(
        scan.sparkSession,
        list(zip(file_names, start_ids)),
        "_file string, _start bigint",
    )
    row_in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    indexed = scan.withColumns(
        {
            "_file": F.col("_metadata.file_name"),
            id_col: F.col("_metadata.file_block_start") + row_in_task + 1,
        }
    )
    return indexed.join(offsets, "_file", "left").select(
        (F.col(id_col) + F.col("_start")).alias(id_col), *scan.columns
    )


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read text files into `line_id` and `line_text` columns.

    In `numbered` files each line starts with its ID and a tab. Otherwise IDs are generated in file order.
    """
    scan = spark.read.text(path, lineSep="\n")
    if numbered:
        line_id = F.substring_index("value", "\t", 1)
        text = F.substring(
            F.col("value").cast("binary"),
            F.octet_length(line_id) + 2,
            F.octet_length("value"),
        )
        return scan.select(
            line_id.cast("bigint").alias("line_id"),
            text.cast("string").alias("line_text"),
        )
    return with_file_order(scan, "line_id").withColumnRenamed("value", "line_text")
