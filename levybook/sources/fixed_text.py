"""Reader for fixed-width text files, including arbitrarily large files with no line breaks.

Widths are measured in characters, not bytes, so record boundaries cannot be derived from a byte offset. The first pass
counts the characters in each byte range, and the second uses the cumulative counts to split on record boundaries.
"""

import re
from functools import partial
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from levybook.runtime import register_pickle_by_value
from levybook.sources import filesystem
from levybook.sources.byte_ranges import RANGE_BYTES, map_ranges, read_range
from levybook.sources.files import read_lines

register_pickle_by_value(__name__)

# Maximum records per row. A file is treated as undelimited if this many follow its header without a line break.
RECORDS_PER_ROW = 1000
# Matches leading continuation bytes of a UTF-8 character that started in the previous range.
UTF8_CONTINUATION_PATTERN = re.compile(rb"[\x80-\xBF]{0,3}")


class _ByteRange(NamedTuple):
    """A byte range of a file. `skip` counts the leading characters that belong to a record from an earlier range."""

    path: str
    offset: int
    size: int
    first_id: int
    skip: int = 0


def read_fixed_text(
    spark: SparkSession, path: str, width: int, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read files of `width`-character records as `line_id` (sort order) and record-aligned `line_text`."""
    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    row_bytes = RECORDS_PER_ROW * width
    samples = (
        filesystem.read_head(spark, file, 2 * row_bytes)[row_bytes:] for file in files
    )
    if all(b"\n" in sample or len(sample) < row_bytes for sample in samples):
        return read_lines(spark, path)

    ranges: list[_ByteRange] = []
    for file in files:
        if filesystem.is_compressed(spark, file):
            raise ValueError(f"{file} cannot be read in ranges; unpack it first")
        for offset in range(0, filesystem.size(spark, file), range_bytes):
            ranges.append(
                _ByteRange(file, offset, range_bytes, len(ranges) * (range_bytes + 1))
            )
    range_stats = map_ranges(
        spark, ranges, _measure_last_line, "breaks boolean, last_line bigint"
    ).collect()
    aligned_ranges = []
    for _, file_ranges in groupby(zip(ranges, range_stats), lambda pair: pair[0].path):
        line_offset = 0
        for part, (has_line_break, last_line_length) in file_ranges:
            aligned_ranges.append(part._replace(skip=-line_offset % width))
            line_offset = last_line_length + (0 if has_line_break else line_offset)
    return map_ranges(
        spark,
        aligned_ranges,
        partial(_read_rows, width=width),
        "line_id bigint, line_text string",
    )


def _decode_range(part: _ByteRange, lookahead: int = 0) -> tuple[str, str]:
    """Return the characters that start in the range and the lookahead text, with carriage returns removed."""
    data = read_range(part.path, part.offset, part.size + 3 + lookahead)
    start, end = (
        UTF8_CONTINUATION_PATTERN.match(data, pos).end() for pos in (0, part.size)
    )
    text = data[start:end].decode("utf-8" if part.offset else "utf-8-sig", "replace")
    return text.replace("\r", ""), data[end:].decode(errors="replace").replace("\r", "")


def _measure_last_line(part: _ByteRange) -> pa.RecordBatch:
    _, line_break, last_line = _decode_range(part)[0].rpartition("\n")
    return pa.record_batch(
        {"breaks": [bool(line_break)], "last_line": [len(last_line)]}
    )


def _read_rows(part: _ByteRange, width: int) -> pa.RecordBatch:
    text, lookahead_text = _decode_range(part, lookahead=8 * width)
    lines = text.split("\n")
    lines[0] = lines[0][part.skip :]
    lines[-1] += lookahead_text.partition("\n")[0][: -len(lines[-1]) % width]
    step = RECORDS_PER_ROW * width
    rows = pa.array(
        [line[pos : pos + step] for line in lines for pos in range(0, len(line), step)],
        pa.string(),
    )
    ids = pa.array(range(part.first_id, part.first_id + len(rows)), pa.int64())
    return pa.record_batch({"line_id": ids, "line_text": rows})
