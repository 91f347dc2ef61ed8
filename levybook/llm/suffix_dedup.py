"""Remove long duplicate byte strings using sharded suffix arrays.

A large corpus does not fit in a single suffix array, so windows are sharded by content:

1. Each window has an anchor: its minimizer, the shorter substring with the smallest hash. Equal windows have equal
   anchors, and a run of windows that share an anchor is called a piece.
2. A piece whose anchor is unique in the corpus has no duplicates. The rest are candidates, and only they are extracted.
3. All candidates with the same anchor go to one shard, whose suffix array and Burrows-Wheeler transform find the first
   occurrence of each string. Every other candidate window is a duplicate.
4. If a skewed anchor has too many distinct pieces for a shard, they are deferred to another pass with longer anchors.
   The last pass uses the whole window as the anchor, so it has no such skew.

Hashes are only used for routing. String equality is decided by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.llm.batches import (
    Ragged,
    changes,
    limit_arrow_batch_size,
    map_batches,
    lengths_to_offsets,
    with_batch_columns,
)
from levybook.llm.burrows_wheeler import find_first_occurrences
from levybook.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    join_by_doc_key,
    select_keyed_bytes,
)
from levybook.llm.hashing import hash_byte_windows, find_minimizers
from levybook.llm.spans import (
    REMOVED_SCHEMA,
    coverage_mask,
    flatten_spans,
    pack_spans,
    find_removed_runs,
)
from levybook.llm.tables import (
    Store,
    materialize_for_application,
    read_corpus,
    workspace,
)
from levybook.operators.keys import join_lookup
from levybook.operators.skew import broadcast_or_salted_join, salted_join

MIN_LENGTH = 100
# Long enough to be rare in prose, and short enough to be shared by a few dozen windows.
ANCHOR_BYTES = 32
# Sized so that the arrays for a text block or a shard fit in the CPU cache.
BLOCK_BYTES, SHARD_BYTES = 1 << 15, 1 << 16
SEGMENT_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "origin"]


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from `text` each substring of `min_length` bytes that also starts at an earlier position.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same document. Overlapping
    occurrences count, and substrings are matched against the original input. Every row is returned with
      - `kept_bytes`: the remaining UTF-8 bytes, which may begin or end mid-character;
      - `kept_text`: the same with partially removed characters dropped, or null if the text is null;
      - `removed`: the maximal removed runs as byte offsets `start` and `end`, and `n_removed`, their total length.

    A null text is treated as empty, and texts are never truncated. Null ids sort last, and texts with the same id are
    ordered by hash. Duplicate rows count as one document and get the same result. Other columns pass through unless
    they share a name with an output column. Empty input produces empty output.
    """
    with workspace(docs.sparkSession, "suffix-dedup") as store:
        marks = reduce(
            DataFrame.unionByName, _mark_windows(docs, min_length, shard_bytes, store)
        )
        marks = materialize_for_application(
            marks.groupBy(*DOC_KEY_COLUMNS).agg(
                F.collect_list(F.struct("step", "span")).alias("marks")
            ),
            "repeats",
        ).rows
    marked_docs, marks_col = join_by_doc_key(docs, marks)
    schema = f"kept_bytes binary, kept_text binary, removed {REMOVED_SCHEMA}, n_removed bigint"
    inputs = F.col("text").cast("binary"), F.col(marks_col)["marks"]
    deduplicated = with_batch_columns(
        marked_docs, partial(_apply_marks, window=min_length), schema, *inputs
    ).drop(marks_col)
    return deduplicated.withColumn(
        "kept_text",
        F.when(F.col("text").isNotNull(), F.col("kept_text").cast("string")),
    )


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every 100-byte substring that has an earlier occurrence, and summarize the result per document."""
    return remove_repeated_bytes(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id",
        (F.length("kept_bytes") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _mark_windows(
    docs: DataFrame, window: int, shard_bytes: int, store: Store
) -> Iterator[DataFrame]:
    """Yield DataFrames of document key, `step` and `span`. In order, even steps flag windows and odd steps clear them."""
    segments = select_keyed_bytes(docs, F.lit(0).cast("bigint").alias("origin"))
    indexable_pieces = []
    for step, anchor_bytes in (
        (0, min(ANCHOR_BYTES, (window + 1) // 2)),
        (2, window - window // 6),
        (4, window),
    ):
        candidates = _find_candidate_pieces(segments, window, anchor_bytes, store)
        spans = candidates.selectExpr(
            *DOC_KEY_COLUMNS, "origin", "explode(pieces.span) AS span"
        )
        yield spans.selectExpr(
            *DOC_KEY_COLUMNS, f"{step} AS step", "span + shiftleft(origin, 32) AS span"
        )

        pieces = _deduplicate_pieces(
            join_lookup(segments, candidates, SEGMENT_KEY_COLUMNS, "inner"),
            window,
            store,
        )
        anchor_sizes = pieces.groupBy("anchor").agg(
            F.sum(F.length("text")).alias("bytes")
        )
        skewed_anchors = (
            store(anchor_sizes.filter(F.col("bytes") > shard_bytes).select("anchor"))
            if anchor_bytes < window
            else None
        )
        if not skewed_anchors or not skewed_anchors.row_count:
            indexable_pieces.append(pieces)
            break
        indexable_pieces.append(
            broadcast_or_salted_join(pieces, *skewed_anchors, ["anchor"], "anti")
        )
        segments = store(
            broadcast_or_salted_join(pieces, *skewed_anchors, ["anchor"], "semi").drop(
                "anchor"
            )
        ).rows
        deferred_span_sql = f"shiftleft(origin, 32) + length(text) - {window - 1}"
        yield segments.selectExpr(
            *DOC_KEY_COLUMNS, f"{step + 1} AS step", f"{deferred_span_sql} AS span"
        )
    # All occurrences of a string are resolved in the same pass, so pieces from different passes can share shards.
    yield _clear_first_occurrences(
        reduce(DataFrame.unionByName, indexable_pieces), window, shard_bytes, step + 1
    )


def _find_candidate_pieces(
    segments: DataFrame, window: int, anchor_bytes: int, store: Store
) -> DataFrame:
    """Return, per segment, the `pieces` whose anchor occurs more than once. Segments with none are omitted."""
    schema = f"{DOC_KEY_SCHEMA}, origin bigint, span bigint, anchor bigint"
    with workspace(segments.sparkSession, "anchors") as temp_store:
        emit_pieces = partial(
            _emit_anchor_windows, window=window, anchor_bytes=anchor_bytes
        )
        pieces = temp_store(map_batches(segments, emit_pieces, schema)).rows
        duplicate_anchors = temp_store(
            pieces.groupBy("anchor").count().filter("count > 1").select("anchor")
        ).rows
        candidates = salted_join(pieces, duplicate_anchors, "anchor", "semi")
        return store(
            candidates.groupBy(*SEGMENT_KEY_COLUMNS).agg(
                F.collect_set(F.struct("span", "anchor")).alias("pieces")
            )
        ).rows


def _deduplicate_pieces(segments: DataFrame, window: int, store: Store) -> DataFrame:
    """Extract and deduplicate pieces. Tasks emit only the earliest copy, as no other can contain a first occurrence."""
    schema = f"{DOC_KEY_SCHEMA}, origin bigint, anchor bigint, text binary"
    with workspace(segments.sparkSession, "pieces") as temp_store:
        # Overlapping pieces compress well when stored in order. Storing also frees the text shuffle before the next one.
        with_sorted_pieces = segments.withColumn("pieces", F.sort_array("pieces"))
        pieces = temp_store(
            map_batches(
                with_sorted_pieces, partial(_slice_pieces, window=window), schema
            )
        ).rows
        earliest = pieces.groupBy("anchor", "text").agg(
            F.min(F.struct(*SEGMENT_KEY_COLUMNS)).alias("place")
        )
        return store(earliest.select("anchor", "text", "place.*")).rows


def _clear_first_occurrences(
    pieces: DataFrame, window: int, shard_bytes: int, step: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_search_shard(shard, window) for shard in _shards(batches, shard_bytes))

    partitioned = limit_arrow_batch_size(
        pieces.repartition("anchor").sortWithinPartitions("anchor")
    )
    return partitioned.mapInArrow(
        search_partition, f"{DOC_KEY_SCHEMA}, span bigint"
    ).withColumn("step", F.lit(step))


def _emit_anchor_windows(
    segments: pa.RecordBatch, window: int, anchor_bytes: int
) -> Iterator[list]:
    texts = Ragged.of_texts(segments["text"])
    width = window - anchor_bytes + 1
    window_count = len(texts.values) - window + 1
    blocks = []
    for block_start in range(0, window_count, BLOCK_BYTES):
        hashes = hash_byte_windows(
            texts.values[block_start : block_start + BLOCK_BYTES + window - 1],
            anchor_bytes,
        )
        minimizers = find_minimizers(hashes, width)
        starts = np.flatnonzero(changes(minimizers))
        blocks.append(
            np.stack(
                [
                    starts + block_start,
                    minimizers[starts] + block_start,
                    hashes[minimizers[starts]].view(np.int64),
                ]
            )
        )
    if not blocks:
        return
    runs = np.concatenate(blocks, axis=1)
    starts, anchor_positions, anchors = runs[:, changes(runs[1])]

    # A window is only valid if it lies entirely within the text that contains its anchor.
    rows = np.searchsorted(texts.offsets, anchor_positions, "right") - 1
    ends = (
        np.minimum(
            np.append(starts[1:], window_count), texts.offsets[rows + 1] - window + 1
        )
        - texts.offsets[rows]
    )
    starts = np.maximum(starts - texts.offsets[rows], 0)
    rows, starts, ends, anchors = np.stack([rows, starts, ends, anchors])[
        :, starts < ends
    ]

    # Periodic text repeats an anchor every few bytes. Two pieces are enough to detect this, so the rest are merged.
    same_anchor = ~changes(anchors) & ~changes(rows)
    is_piece_start = ~(
        same_anchor & np.roll(same_anchor, 1) & ~changes(starts // width)
    )
    rows, starts, ends = (
        rows[is_piece_start],
        starts[is_piece_start],
        ends[np.roll(is_piece_start, -1)],
    )
    yield [
        *(segments[name].take(rows) for name in SEGMENT_KEY_COLUMNS),
        pack_spans(starts, ends - starts),
        anchors[is_piece_start],
    ]


def _slice_pieces(segments: pa.RecordBatch, window: int) -> Iterator[list]:
    texts = Ragged.of_texts(segments["text"])
    origins = segments["origin"].to_numpy()
    spans = flatten_spans(segments["pieces"], "span")
    anchors = segments["pieces"].flatten().field("anchor")
    batch_size = max(BLOCK_BYTES * 16 // window, 1)
    for batch_start in range(0, len(anchors), batch_size):
        rows, starts, counts = (
            values[batch_start : batch_start + batch_size] for values in spans
        )
        pieces = texts.slices(
            texts.offsets[rows] + starts, counts + window - 1
        ).to_binary()
        keys = (segments[name].take(rows) for name in DOC_KEY_COLUMNS)
        yield [
            *keys,
            origins[rows] + starts,
            anchors[batch_start : batch_start + batch_size],
            pieces,
        ]


def _shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup pieces sorted by anchor into shards, without splitting an anchor across shards."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        starts = np.flatnonzero(changes(batch["anchor"].to_numpy()))
        boundaries = starts[
            changes(Ragged.of_texts(batch["text"]).offsets[starts] // shard_bytes)
        ]
        yield from (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))
        remainder = [batch[boundaries[-1] :]]
    yield from remainder


def _search_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    shard = shard.sort_by([(name, "ascending") for name in DOC_KEY_COLUMNS])
    ids, tags, origins = (shard[name].to_numpy() for name in SEGMENT_KEY_COLUMNS)
    pieces = Ragged.of_texts(shard["text"])
    positions = find_first_occurrences(
        pieces, window, (np.cumsum(changes(ids) | changes(tags)) << 32) + origins
    )
    rows = np.searchsorted(pieces.offsets, positions, "right") - 1
    run_starts = np.flatnonzero(
        changes(positions - np.arange(len(positions))) | changes(rows)
    )
    rows = rows[run_starts]
    spans = pack_spans(
        positions[run_starts] - pieces.offsets[rows] + origins[rows],
        np.diff(run_starts, append=len(positions)),
    )
    return pa.record_batch([ids[rows], tags[rows], spans], [*DOC_KEY_COLUMNS, "span"])


def _apply_marks(text: pa.Array, marks: pa.ListArray, window: int) -> list:
    texts = Ragged.of_texts(text)
    size = len(texts.values)
    spans = flatten_spans(marks, "span")
    steps = marks.flatten().field("step").to_numpy()
    starts = texts.offsets[spans.rows] + spans.starts
    is_duplicate = np.zeros(size, bool)
    for step in np.unique(steps):
        is_duplicate[
            coverage_mask(size, starts[steps == step], spans.counts[steps == step])
        ] = (step % 2 == 0)
    is_removed = coverage_mask(size, np.flatnonzero(is_duplicate), window)
    runs, removed_counts = find_removed_runs(Ragged(is_removed, texts.offsets))

    is_continuation = (texts.values & 0xC0) == 0x80
    is_continuation[texts.offsets[:-1][texts.lengths > 0]] = False
    in_removed_char = is_removed.copy()
    for _ in range(3):
        in_removed_char[1:] |= in_removed_char[:-1] & is_continuation[1:]
        in_removed_char[:-1] |= in_removed_char[1:] & is_continuation[1:]
    removed_char_bytes = find_removed_runs(Ragged(in_removed_char, texts.offsets))[1]
    return [
        Ragged(
            texts.values[~is_removed],
            lengths_to_offsets(texts.lengths - removed_counts),
        ).to_binary(),
        Ragged(
            texts.values[~in_removed_char],
            lengths_to_offsets(texts.lengths - removed_char_bytes),
        ).to_binary(),
        runs,
        removed_counts,
    ]
