"""Parallel reader for shapefile attribute tables, stored as dBase (.dbf) files. Geometry is not read."""

import codecs
import re
import struct
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from levybook.functions.text import nullify_empty_strings
from levybook.runtime import register_pickle_by_value
from levybook.sources import filesystem
from levybook.sources.byte_ranges import RANGE_BYTES, map_ranges, read_range
from levybook.sources.tables import text_schema

register_pickle_by_value(__name__)

# dBase layout: file header, field descriptor, descriptor terminator, and the deletion flag in a record's first byte.
FILE_HEADER = struct.Struct("<4xIHH20x")
FIELD_DESCRIPTOR = struct.Struct("<11s5xB15x")
END_OF_FIELDS = 0x0D
DELETED_FLAG = ord("*")
MAX_HEADER_BYTES = 1 << 16
# Delimits values so a column can be decoded in one call. The four ASCII separators are the same in every code page.
VALUE_SEPARATOR = "\x1f\x1e\x1d\x1c"


class _DbfTable(NamedTuple):
    path: str
    encoding: str
    record_size: int
    fields: dict[str, slice]


class _Chunk(NamedTuple):
    """A byte range aligned to record boundaries."""

    table: _DbfTable
    offset: int
    size: int


def read_attributes(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    encoding: str = "UTF-8",
    chunk_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read the given attributes (case-insensitive) as strings, plus each table's `encoding`. Blanks become null.

    Each path is a .shp or .dbf file. The encoding comes from the .cpg sidecar file, or from `encoding` if there is
    none. Unknown encodings and undecodable bytes raise an error. Records are fixed-length, so each task reads its own
    byte range.
    """
    chunks = [
        chunk
        for path in paths
        for chunk in _plan_chunks(spark, path, columns, encoding, chunk_bytes)
    ]
    read = partial(_read_chunk, columns=list(columns))
    return nullify_empty_strings(
        map_ranges(spark, chunks, read, text_schema([*columns, "encoding"]))
    )


def resolve_encoding(code_page: str) -> str:
    """Return the Python codec name for a .cpg value such as 'UTF-8', '1252', 'ANSI 1252' or '88591'."""
    match = re.fullmatch(r"(?:ANSI |OEM )?(8859-?)?(\d+)", code_page, re.IGNORECASE)
    return codecs.lookup(
        f"{'iso8859-' if match[1] else 'cp'}{match[2]}" if match else code_page
    ).name


def _plan_chunks(
    spark: SparkSession, path: str, columns: Sequence[str], encoding: str, size: int
) -> Iterator[_Chunk]:
    stem = re.sub(r"\.(shp|dbf)$", "", path)
    if filesystem.exists(spark, f"{stem}.cpg"):
        encoding = (
            filesystem.read_head(spark, f"{stem}.cpg", 100)
            .decode("utf-8-sig", "replace")
            .strip()
        )
    try:
        resolve_encoding(encoding)
    except LookupError:
        raise ValueError(f"{path} has the unknown encoding {encoding!r}") from None
    head = filesystem.read_head(spark, f"{stem}.dbf", MAX_HEADER_BYTES)
    record_count, header_size, record_size = FILE_HEADER.unpack_from(head)
    table = _DbfTable(
        f"{stem}.dbf",
        encoding,
        record_size,
        _parse_field_slices(head[FILE_HEADER.size : header_size]),
    )
    missing = [name for name in columns if name.lower() not in table.fields]
    if missing:
        raise ValueError(f"{path} has no attribute {', '.join(missing)}")
    rows_per_chunk = max(size // record_size, 1)
    for start in range(0, record_count, rows_per_chunk):
        yield _Chunk(
            table,
            header_size + start * record_size,
            min(rows_per_chunk, record_count - start) * record_size,
        )


def _parse_field_slices(descriptors: bytes) -> dict[str, slice]:
    """Map each lowercase field name to its byte slice within a record."""
    aligned_size = len(descriptors) - len(descriptors) % FIELD_DESCRIPTOR.size
    fields, offset = {}, 1
    for name, width in FIELD_DESCRIPTOR.iter_unpack(descriptors[:aligned_size]):
        if name[0] == END_OF_FIELDS:
            break
        fields[name.partition(b"\0")[0].decode("latin-1").lower()] = slice(
            offset, offset + width
        )
        offset += width
    return fields


def _read_chunk(chunk: _Chunk, columns: list[str]) -> pa.RecordBatch:
    table = chunk.table
    records = np.frombuffer(
        read_range(table.path, chunk.offset, chunk.size), np.uint8
    ).reshape(-1, table.record_size)
    active_records = records[records[:, 0] != DELETED_FLAG]
    arrays = [_decode_field(active_records, table, name) for name in columns]
    return pa.record_batch(
        [*arrays, pa.repeat(table.encoding, len(active_records))],
        [*columns, "encoding"],
    )


def _decode_field(records: np.ndarray, table: _DbfTable, name: str) -> pa.Array:
    separators = np.tile(
        np.frombuffer(VALUE_SEPARATOR.encode(), np.uint8), (len(records), 1)
    )
    column_bytes = np.hstack(
        [records[:, table.fields[name.lower()]], separators]
    ).tobytes()
    try:
        text = column_bytes.decode(resolve_encoding(table.encoding))
    except UnicodeDecodeError as error:
        invalid_bytes = error.object[error.start : error.end]
        raise ValueError(
            f"{name} in {table.path} holds {invalid_bytes!r}, which is not {table.encoding}"
        ) from None
    values = pc.split_pattern(pa.array([text]), VALUE_SEPARATOR).flatten()[:-1]
    return pc.utf8_trim(pc.utf8_rtrim(values, "\0"), " ")
