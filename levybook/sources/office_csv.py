"""Reader for county office CSV files of any size, with varying headers and line endings, and multiline values.

In multiline mode, Spark's CSV reader assigns each file to a single task. This reader scans files as lines in parallel
splits instead. A lightweight first pass computes each split's final quote state for both initial states (inside or
outside a quoted value). Chaining these summaries resolves each split's actual initial state, and the second pass
assembles its lines into records.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.operators.columns import with_columns_once
from levybook.runtime import collect_bounded, run_concurrently, register_pickle_by_value
from levybook.sources import filesystem
from levybook.sources.files import FULL_ID_RANGE, CSV_QUOTING
from levybook.sources.tables import text_schema

register_pickle_by_value(__name__)

MAX_HEADER_BYTES, MAX_SPLITS = 1 << 16, 2_000_000
MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
# A quote opens a quoted value only at the start of a field. Elsewhere, as in 5" pipe, it is a literal character.
_QUOTED = r'(?:[^"]|"")*'
_BARE = r'(?:[^,"][^,]*)?'
_OPEN_QUOTE_PATTERN = rf'(?:(?:"{_QUOTED}")?{_BARE},)*"{_QUOTED}'
ENDS_IN_QUOTES_PATTERNS = (
    rf"^{_OPEN_QUOTE_PATTERN}$",
    rf'^{_QUOTED}(?:"{_BARE},{_OPEN_QUOTE_PATTERN})?$',
)

Split = tuple[str, int, int]


class _CsvFormat(NamedTuple):
    line_end: str
    columns: tuple[str, ...]


class _SplitStart(NamedTuple):
    """A split's first line number and, if it starts mid-record, that of the split where the record began."""

    line: int
    began: int | None


def read_office_csv(
    spark: SparkSession, paths: str | list[str], row_ids: range | None = None
) -> DataFrame:
    """Read CSV files as strings, parsing each with its own header and keeping the columns common to all files.

    If `row_ids` is given, files without a `row_id` column get IDs from that range, ordered by file name and line.
    Blank lines are skipped. Raises ValueError if a file ends inside a quoted value.
    """
    # Pin the split size so both passes see the same splits; otherwise it would vary with cluster size.
    if spark.conf.get(MIN_SPLITS_SETTING, None) is None:
        spark.conf.set(MIN_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
    files_by_format = defaultdict(list)
    for path in sorted(map(unquote, spark.read.text(paths).inputFiles())):
        if head := filesystem.read_head(spark, path, MAX_HEADER_BYTES):
            files_by_format[_detect_format(head, path)].append(
                filesystem.escape_glob(path)
            )
    if not files_by_format:
        raise ValueError(f"no CSV files in {paths}")
    split_columns = [
        f"_metadata.{name}"
        for name in ("file_path", "file_block_start", "file_block_length")
    ]
    scans = {
        fmt: spark.read.text(files, lineSep=fmt.line_end).select(
            *split_columns, F.col("value").cast("binary")
        )
        for fmt, files in files_by_format.items()
    }
    starts = _find_split_starts(
        reduce(DataFrame.union, scans.values()), (row_ids or FULL_ID_RANGE).start
    )

    dfs = []
    for fmt, lines in scans.items():
        parsed = _parse_records(
            _assemble_records(lines, fmt.line_end, starts), fmt.columns
        )
        skip_row_ids = not row_ids or "row_id" in map(str.lower, fmt.columns)
        dfs.append(
            parsed.select("row.*")
            if skip_row_ids
            else parsed.selectExpr("line AS row_id", "row.*")
        )
    common_columns = [
        name
        for name in dfs[0].columns
        if all(name.lower() in map(str.lower, df.columns) for df in dfs)
    ]
    return reduce(
        DataFrame.union,
        (df.selectExpr(*(f"`{name}`" for name in common_columns)) for df in dfs),
    )


def read_csv_shards(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Union CSV shards whose headers may differ in order, case and extra columns.

    `shard` is the 1-based index of the path. `row_id` is preserved if present, otherwise generated in input order.
    """
    if not paths:
        raise ValueError("no CSV shards to read")
    ids_per_shard = len(FULL_ID_RANGE) // len(paths)

    def read_shard(index: int) -> DataFrame:
        df = read_office_csv(
            spark,
            paths[index],
            range(index * ids_per_shard, (index + 1) * ids_per_shard),
        )
        aliased_columns = (f"`{name}` AS `{name}`" for name in columns)
        return df.selectExpr(
            "bigint(row_id) AS row_id", f"{index + 1} AS shard", *aliased_columns
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(read_shard, index) for index in range(len(paths)))
        ),
    )


def _detect_format(head: bytes, path: str) -> _CsvFormat:
    header, line_end = re.match(
        r"([^\r\n]*)(\r\n|\r|\n|)", head.decode("utf-8-sig", "replace")
    ).groups()
    if not header:
        raise ValueError(f"{path} doesn't start with a header")
    columns: list[str] = []
    for index, name in enumerate(next(csv.reader([header]))):
        columns.append(
            name
            if name and name.lower() not in map(str.lower, columns)
            else f"_c{index}"
        )
    return _CsvFormat("\r" if line_end == "\r" else "\n", tuple(columns))


def _find_split_starts(lines: DataFrame, first_line: int) -> dict[Split, _SplitStart]:
    schema = "path string, offset bigint, size bigint, lines bigint, ends_inside array<boolean>, closes array<boolean>"
    summaries = sorted(
        collect_bounded(
            lines.mapInArrow(_summarize_splits, schema), MAX_SPLITS, "splits"
        )
    )
    starts = {}
    for path, splits in groupby(summaries, itemgetter(0)):
        origin_line = None
        for split in splits:
            starts[split[:3]], in_quotes = (
                _SplitStart(first_line, origin_line),
                origin_line is not None,
            )
            if not in_quotes or split.closes[in_quotes]:
                origin_line = first_line if split.ends_inside[in_quotes] else None
            first_line += split.lines
        if origin_line is not None:
            raise ValueError(f"{path} ends within a quoted value")
    return starts


def _assemble_records(
    lines: DataFrame, line_end: str, starts: dict[Split, _SplitStart]
) -> DataFrame:
    """Return each record's first `line` and its text. Only fragments of records that span splits are shuffled."""
    join = partial(_join_lines, line_end=line_end.encode(), starts=starts)
    parts = lines.mapInArrow(join, "line bigint, text binary, began bigint").withColumn(
        "text", F.expr("string(text)")
    )
    records = parts.filter("began IS NULL").drop("began")
    if all(start.began is None for start in starts.values()):
        return records
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line", "text")))["text"], line_end
    )
    return records.union(
        parts.dropna(subset="began")
        .groupBy("began")
        .agg(F.min("line"), text)
        .drop("began")
    )


def _parse_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    row = F.from_csv(F.rtrim("text", F.lit("\r")), text_schema(columns), CSV_QUOTING)
    return with_columns_once(
        records.filter(~F.col("text").isin("", "\r")), {"row": row}
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    """Yield each of a task's splits with its lines in chunks, excluding the header."""

    def iter_chunks() -> Iterator[tuple[Split, pa.Array]]:
        previous_split = None
        for batch in batches:
            key_changes = [
                pc.not_equal(column[1:], column[:-1]) for column in batch.columns[:2]
            ]
            for start, end in pairwise(
                [0, *(np.flatnonzero(pc.or_(*key_changes)) + 1), len(batch)]
            ):
                uri, offset, size = (
                    column[start].as_py() for column in batch.columns[:3]
                )
                split = unquote(urlparse(uri).path), offset, size
                start, previous_split = (
                    start + (offset == 0 and split != previous_split),
                    split,
                )
                if start < end:
                    yield split, batch["value"][start:end]

    return (
        (split, (lines for _, lines in chunks))
        for split, chunks in groupby(iter_chunks(), itemgetter(0))
    )


def _compute_quote_states(lines: pa.Array) -> np.ndarray:
    """Whether each line ends within a quoted value: one row for a start outside any, and one for a start inside."""
    quote_idx = np.flatnonzero(pc.match_substring(lines, '"'))
    transitions = np.repeat([[False], [True]], len(lines), axis=1)
    transitions[:, quote_idx] = [
        pc.match_substring_regex(lines.take(quote_idx), p)
        for p in ENDS_IN_QUOTES_PATTERNS
    ]
    # Each line preserves the state, toggles it, or resets it to a value that is independent of earlier lines.
    toggled = np.logical_xor.accumulate(transitions[0] & ~transitions[1])
    last_reset = np.maximum.accumulate(
        np.where(transitions[0] == transitions[1], np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset >= 0, (transitions[0] ^ toggled)[last_reset], [[False], [True]]
        )
        ^ toggled
    )


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (path, offset, size), chunks in _group_by_split(batches):
        count = 0
        quoted = np.array([False, True])
        closes = np.zeros(2, bool)
        for lines in chunks:
            states = _compute_quote_states(lines)[quoted.astype(int)]
            count = count + len(lines)
            quoted = states[:, -1]
            closes = closes | ~states.all(axis=1)
        summary = {
            "path": path,
            "offset": offset,
            "size": size,
            "lines": count,
            "ends_inside": quoted,
            "closes": closes,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _join_lines(
    batches: Iterator[pa.RecordBatch], line_end: bytes, starts: dict
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        lines: pa.Array, offsets: np.ndarray, first_line: int, origin_line: int | None
    ) -> pa.RecordBatch:
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), lines),
            pa.scalar(line_end),
        )
        origin_lines = pa.concat_arrays(
            [pa.array([origin_line], pa.int64()), pa.nulls(len(texts) - 1, pa.int64())]
        )
        return pa.record_batch(
            [first_line + offsets[:-1], texts, origin_lines], ["line", "text", "began"]
        )

    for split, chunks in _group_by_split(batches):
        if split not in starts:
            raise RuntimeError(
                f"{split[0]} or the size of its splits changed since the table was opened"
            )
        line, origin_line = starts[split]
        in_quotes = origin_line is not None
        buf = pa.array([], pa.binary())
        for lines in chunks:
            states = _compute_quote_states(lines)[int(in_quotes)]
            offsets = np.append(0, np.flatnonzero(~states) + len(buf) + 1)
            in_quotes = states[-1]
            buf = pa.concat_arrays([buf, lines])
            if offsets[-1]:
                yield build_batch(buf, offsets, line, origin_line)
                line, origin_line, buf = line + offsets[-1], None, buf[offsets[-1] :]
        if len(buf):
            yield build_batch(
                buf,
                np.array([0, len(buf)]),
                line,
                starts[split].line if origin_line is None else origin_line,
            )
