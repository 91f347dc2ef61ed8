"""Parallel byte-range reads for files without line breaks, which Spark's built-in readers cannot split.

Tasks open the files with pyarrow, which gets its credentials from the host rather than the Hadoop configuration.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from levybook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

T = TypeVar("T")

RANGE_BYTES = 32 << 20


def map_ranges(
    spark: SparkSession,
    ranges: Sequence[T],
    read: Callable[[T], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Build a DataFrame by applying `read` to each range, with one task per range."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            read(ranges[index])
            for batch in batches
            for index in batch.column(0).to_pylist()
        )

    return spark.range(len(ranges), numPartitions=max(len(ranges), 1)).mapInArrow(
        read_partition, schema
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a pyarrow file system and the path within it."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@") if ":/" in path else path
    )


def read_range(path: str, offset: int, size: int) -> bytes:
    fs, fs_path = resolve_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        return file.read_at(min(size, file.size() - offset), offset)
