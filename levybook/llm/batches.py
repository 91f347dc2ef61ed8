"""Helpers for running NumPy code on Arrow batches, with all texts in a batch stored in one flat array."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Task memory usage is tens of times the batch size, and Spark allows 64 MB batches by default.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20


class Ragged(NamedTuple):
    """A ragged array of variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged array of bytes from a string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets or bytes(8), np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_unordered(
        cls, row_indices: np.ndarray, values: np.ndarray, row_count: int
    ) -> "Ragged":
        """Group values by row index, preserving their order within each row."""
        return cls(
            values[np.argsort(row_indices, kind="stable")],
            lengths_to_offsets(np.bincount(row_indices, minlength=row_count)),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Return a ragged array whose rows are arbitrary slices of `values`."""
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def take(self, row_indices: np.ndarray) -> "Ragged":
        return self.slices(self.offsets[row_indices], self.lengths[row_indices])

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first element is always true."""
    is_changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_changed[1:])
    return is_changed


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[list]], schema: str
) -> DataFrame:
    """Map each Arrow batch to zero or more output batches, which `func` yields as lists of columns."""
    field_names = StructType.fromDDL(schema).names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(columns, field_names)
            for batch in batches
            for columns in func(batch)
        )

    return limit_arrow_batch_size(df).mapInArrow(process_partition, schema)


def with_batch_columns(
    df: DataFrame, func: Callable[..., list], schema: str, *input_cols: Column | str
) -> DataFrame:
    """Add the columns that `func` computes from `input_cols` as Arrow arrays, replacing any with the same name.

    The other columns stay in the JVM, and downstream filters never cause `func` to be evaluated twice.
    """
    return_type = StructType.fromDDL(schema)
    field_names = return_type.names

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(func(*arrays), field_names)

    result_col = unique_column_name(df, "_result")
    udf_expr = F.arrow_udf(process_batch, return_type)(*input_cols)
    result_df = limit_arrow_batch_size(df).withColumn(
        result_col, F.explode(F.array(udf_expr))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in field_names}
    ).drop(result_col)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size to BATCH_BYTES, unless a limit is already configured."""
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
