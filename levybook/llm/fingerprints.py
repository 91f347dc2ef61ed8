"""Fingerprints for finding the paragraphs that differ between two versions of a document.

A fingerprint is an invertible Bloom lookup table (IBLT) of paragraph digests (Goodrich and Mitzenmacher, 2011;
Eppstein et al., 2011). Each digest is added to three cells. Subtracting two tables cancels all shared paragraphs,
regardless of their number. The difference is then decoded by peeling: a pure cell holds a single recoverable digest,
and removing that digest can make other cells pure. If decoding fails, it is retried with larger tables.

A paragraph is a stripped, non-empty line. Its digest is the 64-bit XXH3 hash of its UTF-8 bytes.
"""

import base64
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.llm.batches import Ragged, lengths_to_offsets, with_batch_columns
from levybook.llm.hashing import GOLDEN, mix

# A digest maps to one cell in each of PARTS subtables. The default width can decode about a dozen changes.
PARTS, WIDTH = 3, 8
CELL_DTYPE = np.dtype([("counts", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
DIFFERENCE_SCHEMA = "struct<likeness: double, removed: array<bigint>, added: array<bigint>, cells: bigint>"


class Tables(NamedTuple):
    """One IBLT per row. Each cell stores the count of its digests, their sum, and the sum of their checksums."""

    counts: np.ndarray
    digests: np.ndarray
    checks: np.ndarray

    @classmethod
    def of_paragraphs(cls, paragraphs: Ragged, width: int) -> "Tables":
        tables = cls(
            *(
                np.zeros((len(paragraphs.lengths), PARTS, width), CELL_DTYPE[name])
                for name in cls._fields
            )
        )
        tables.add(
            paragraphs.rows,
            paragraphs.values,
            np.ones(len(paragraphs.values), np.int32),
        )
        return tables

    @classmethod
    def of_fingerprints(cls, fingerprints: pa.Array, width: int) -> "Tables":
        empty_table = bytes(PARTS * width * CELL_DTYPE.itemsize)
        data = b"".join(
            base64.b64decode(text) if text else empty_table
            for text in fingerprints.to_pylist()
        )
        cells = np.frombuffer(data, CELL_DTYPE).reshape(len(fingerprints), PARTS, width)
        return cls(*(cells[name] for name in cls._fields))

    def to_fingerprints(self) -> pa.Array:
        cells = np.rec.fromarrays(self, CELL_DTYPE).view(np.ndarray)
        return pa.array(
            [base64.b64encode(table.tobytes()) for table in cells], pa.string()
        )

    @property
    def sizes(self) -> np.ndarray:
        return self.counts[:, 0].sum(axis=1)

    def add(self, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray) -> None:
        width = self.counts.shape[2]
        deltas = (
            signs,
            digests * signs.astype(np.uint64),
            _compute_checksums(digests) * signs.astype(np.uint32),
        )
        for subtable in range(PARTS):
            cells = (rows * PARTS + subtable) * width + (
                mix(digests + np.uint64(subtable)) % width
            ).view(np.int64)
            for sums, delta in zip(self, deltas):
                np.add.at(sums.reshape(-1), cells, delta)

    def minus(self, other: "Tables") -> "Tables":
        return Tables(
            *(np.ascontiguousarray(left - right) for left, right in zip(self, other))
        )

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Peel the tables in place. Return a mask of fully decoded tables and their (row, digest, sign) entries."""
        decoded = [np.empty((3, 0), np.int64)]
        for _ in range(PARTS * self.counts.shape[2]):
            for subtable in range(PARTS):
                rows, cells = np.nonzero(np.abs(self.counts[:, subtable]) == 1)
                signs, digests, checksums = (
                    sums[rows, subtable, cells] for sums in self
                )
                digests = digests * signs.astype(np.uint64)
                is_pure = _compute_checksums(digests) == checksums * signs.astype(
                    np.uint32
                )
                self.add(rows[is_pure], digests[is_pure], -signs[is_pure])
                decoded.append(
                    np.stack([rows, digests.view(np.int64), signs])[:, is_pure]
                )
            if not any(peeled.size for peeled in decoded[-PARTS:]):
                break
        is_decoded = ~np.any([sums.any(axis=(1, 2)) for sums in self], axis=0)
        entries = np.concatenate(decoded, axis=1)
        return is_decoded, entries[:, is_decoded[entries[0]]]


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    width: int = WIDTH,
) -> DataFrame:
    """Add the fingerprint of a text column as a fixed-length Base64 string.

    It depends only on the set of paragraphs, so identical texts and duplicate rows get the same fingerprint. Null text
    is treated as empty, and text is never truncated. Other columns pass through, but an existing `output_col` is
    replaced. Empty input produces empty output.
    """
    return with_batch_columns(
        docs,
        partial(_fingerprint, width=width),
        f"`{output_col}` string",
        F.col(text_col).cast("binary"),
    )


def compare_fingerprints(
    pairs: DataFrame,
    old: str,
    new: str,
    output_col: str = "difference",
    width: int = WIDTH,
) -> DataFrame:
    """Compare two fingerprint columns without their source texts, and add a struct column with:

      - `removed` and `added`: the sorted digests of the paragraphs found only in the old or only in the new text;
      - `likeness`: the Jaccard similarity of the two paragraph sets, or 1 if both are empty;
      - `cells`: the size of the tables used to decode the difference.

    The struct is null if either fingerprint is null, or if the difference is too large to decode at this width.
    """
    return with_batch_columns(
        pairs,
        partial(_compare_stored, width=width),
        f"`{output_col}` {DIFFERENCE_SCHEMA}",
        old,
        new,
    )


def compare_versions(
    pairs: DataFrame,
    old: str,
    new: str,
    output_col: str = "difference",
    width: int = WIDTH,
) -> DataFrame:
    """Add a `<column>_fingerprint` for each of two text columns, plus the difference between the fingerprints.

    The width is doubled until decoding succeeds, so the difference is never null. Edge cases are handled as in
    `with_fingerprint`.
    """
    texts = (F.col(column).cast("binary") for column in (old, new))
    schema = f"`{old}_fingerprint` string, `{new}_fingerprint` string, `{output_col}` {DIFFERENCE_SCHEMA}"
    return with_batch_columns(
        pairs, partial(_compare_texts, width=width), schema, *texts
    )


def _hash_paragraphs(texts: pa.Array) -> Ragged:
    paragraph_sets = [
        set(map(bytes.strip, (text or b"").split(b"\n"))) - {b""}
        for text in texts.to_pylist()
    ]
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(paragraph_sets)), np.uint64
    )
    return Ragged(
        digests, lengths_to_offsets(np.fromiter(map(len, paragraph_sets), np.int64))
    )


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return mix(digests ^ GOLDEN).astype(np.uint32)


def _fingerprint(texts: pa.Array, width: int) -> list:
    return [Tables.of_paragraphs(_hash_paragraphs(texts), width).to_fingerprints()]


def _compare_stored(old: pa.Array, new: pa.Array, width: int) -> list:
    old_tables = Tables.of_fingerprints(old, width)
    new_tables = Tables.of_fingerprints(new, width)
    is_decoded, entries = old_tables.minus(new_tables).peel()
    is_valid = is_decoded & np.asarray(old.is_valid()) & np.asarray(new.is_valid())
    return [
        _build_difference_struct(
            entries, old_tables.sizes + new_tables.sizes, is_valid * PARTS * width
        )
    ]


def _compare_texts(old: pa.Array, new: pa.Array, width: int) -> list:
    versions = _hash_paragraphs(old), _hash_paragraphs(new)
    old_tables, new_tables = (
        Tables.of_paragraphs(paragraphs, width) for paragraphs in versions
    )
    fingerprints = old_tables.to_fingerprints(), new_tables.to_fingerprints()
    pending, cell_counts, decoded = (
        np.arange(len(old)),
        np.zeros(len(old), np.int64),
        [np.empty((3, 0), np.int64)],
    )
    while len(pending):
        is_decoded, entries = old_tables.minus(new_tables).peel()
        entries[0] = pending[entries[0]]
        decoded.append(entries)
        cell_counts[pending[is_decoded]] = PARTS * width
        pending, width = pending[~is_decoded], 2 * width
        old_tables, new_tables = (
            Tables.of_paragraphs(paragraphs.take(pending), width)
            for paragraphs in versions
        )
    return [
        *fingerprints,
        _build_difference_struct(
            np.concatenate(decoded, axis=1),
            versions[0].lengths + versions[1].lengths,
            cell_counts,
        ),
    ]


def _build_difference_struct(
    entries: np.ndarray, sizes: np.ndarray, cell_counts: np.ndarray
) -> pa.Array:
    rows, digests, signs = entries[:, np.argsort(entries[1])]
    removed, added = (
        Ragged.of_unordered(rows[signs == sign], digests[signs == sign], len(sizes))
        for sign in (1, -1)
    )
    num_changes = removed.lengths + added.lengths
    similarity = np.divide(
        sizes - num_changes,
        sizes + num_changes,
        out=np.ones(len(sizes)),
        where=sizes > 0,
    )
    fields = {
        "likeness": similarity,
        "removed": removed.to_list(),
        "added": added.to_list(),
        "cells": cell_counts,
    }
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=pa.array(cell_counts == 0)
    )
