"""Spans of consecutive text windows, the intermediate format of both substring deduplication pipelines.

A span is packed into one int64: the first window's position in the upper 32 bits and the window count in the lower 32.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from levybook.llm.batches import Ragged

REMOVED_SCHEMA = "array<struct<start: bigint, end: bigint>>"


class Spans(NamedTuple):
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def pack_spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (starts.astype(np.int64) << 32) | counts


def unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return spans >> 32, spans & 0xFFFFFFFF


def flatten_spans(span_lists: pa.ListArray, field: str | None = None) -> Spans:
    """Flatten and unpack each row's spans, read from the struct `field` if given. Null lists are treated as empty."""
    values = span_lists.flatten().field(field) if field else span_lists.flatten()
    rows = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    return Spans(rows, *unpack_spans(values.to_numpy()))


def coverage_mask(
    size: int, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by at least one range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, starts + lengths, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def find_removed_runs(removal_mask: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Return each row's maximal runs of True values as REMOVED_SCHEMA, along with their total length."""
    continues_run = np.zeros(len(removal_mask.values) + 1, bool)
    continues_run[1:-1] = removal_mask.values[1:] & removal_mask.values[:-1]
    continues_run[removal_mask.offsets] = False
    starts = np.flatnonzero(removal_mask.values & ~continues_run[:-1])
    ends = np.flatnonzero(removal_mask.values & ~continues_run[1:]) + 1
    offsets = np.searchsorted(starts, removal_mask.offsets)
    row_starts = np.repeat(removal_mask.offsets[:-1], np.diff(offsets))
    runs = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    totals = np.diff(np.concatenate([[0], np.cumsum(ends - starts)])[offsets])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), runs), totals
