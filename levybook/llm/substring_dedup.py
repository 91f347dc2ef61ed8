"""Remove word windows that appear in an earlier document, using level-wise window doubling.

A window can only be a duplicate if all of its sub-windows are. Short windows are therefore counted first, and only the
duplicates are extended to twice their length, until the full length is reached or no candidates remain. Each level
processes only the text segments that passed the previous one. A level is a single aggregation that returns the unique
windows, so a window shared by half the corpus costs one row per task and is never joined.

The first level needs only one short window per full window: the minimizer (smallest hash), which is the same for equal
windows and is shared by several adjacent ones. Full windows are compared using two independent 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.llm.batches import (
    Ragged,
    changes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    with_batch_columns,
)
from levybook.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    join_by_doc_key,
    select_keyed_bytes,
)
from levybook.llm.hashing import find_words, hash_windows, hash_words, find_minimizers
from levybook.llm.spans import (
    REMOVED_SCHEMA,
    Spans,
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
from levybook.runtime import create_local_df

WINDOW_WORDS = 13
# Nearly all shorter windows have duplicates in a large corpus, so counting them would prune nothing.
SEED_WORDS = 4
SEGMENT_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "origin"]

# DuckDB SQL equivalent of `doubling_substring_dedup`.
UNSHARED_WORDS_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS size FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
repeats AS (SELECT doc_id, place FROM windows WHERE size = 13 QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def remove_shared_windows(
    docs: DataFrame, window: int = WINDOW_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Remove from `text` each run of `window` words that also appears in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, and duplicates within a single document are ignored. Every row is returned with
      - `kept_text`: the remaining words joined by a single space;
      - `removed`: the maximal removed runs as word offsets `start` and `end`;
      - `n_words` and `n_removed`.

    A null text has no words, and texts are never truncated. Null ids sort last, and texts with the same id are ordered
    by hash. Duplicate rows count as one document and get the same result. Other columns pass through unless they share
    a name with an output column. Empty input produces empty output.
    """
    lengths = [min(seed_words, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    with workspace(docs.sparkSession, "substring-dedup") as store:
        segments = _find_candidate_segments(docs, lengths[:-1], window, store)
        if segments is None:
            marks = create_local_df(
                docs.sparkSession,
                [],
                f"{DOC_KEY_SCHEMA}, suspects array<bigint>, firsts array<bigint>",
            )
        else:
            marks = materialize_for_application(
                _resolve_final_level(segments, window), "shared-windows"
            ).rows

    marked_docs, marks_col = join_by_doc_key(docs, marks)
    schema = (
        f"kept_text binary, removed {REMOVED_SCHEMA}, n_words bigint, n_removed bigint"
    )
    inputs = (
        F.col("text").cast("binary"),
        F.col(marks_col)["suspects"],
        F.col(marks_col)["firsts"],
    )
    deduplicated = with_batch_columns(
        marked_docs, partial(_remove_words, window=window), schema, *inputs
    ).drop(marks_col)
    return deduplicated.withColumn("kept_text", F.col("kept_text").cast("string"))


def doubling_substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every 13-word window that appears in an earlier document, and summarize the result per document."""
    deduplicated = remove_shared_windows(read_corpus(spark, tables_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def _find_candidate_segments(
    docs: DataFrame, lengths: list[int], window: int, store: Store
) -> DataFrame | None:
    """Return the segments whose full windows contain a duplicate window of every given length, or None if none do."""
    if not lengths:
        return select_keyed_bytes(docs, F.lit(0).cast("bigint").alias("origin"))
    with workspace(docs.sparkSession, "level") as temp_store:
        segments = _find_candidate_segments(docs, lengths[:-1], window, temp_store)
        if segments is None:
            return None
        with_unique_spans = join_lookup(
            segments,
            temp_store(_find_unique_windows(segments, lengths, window)).rows,
            SEGMENT_KEY_COLUMNS,
        )
        schema = f"{DOC_KEY_SCHEMA}, origin bigint, text binary"
        candidates = store(
            map_batches(
                with_unique_spans,
                partial(_slice_candidate_segments, window=window),
                schema,
            )
        )
    return candidates.rows if candidates.row_count else None


def _find_unique_windows(
    segments: DataFrame, lengths: list[int], window: int
) -> DataFrame:
    """Return, per segment, the `spans` of full windows whose sub-window of length `lengths[-1]` is unique."""
    location_aggs = (F.min(name).alias(name) for name in [*SEGMENT_KEY_COLUMNS, "span"])
    window_counts = (
        _windows(segments, lengths, window, ["hash"])
        .groupBy("hash")
        .agg(F.count("*").alias("count"), *location_aggs)
    )
    return (
        window_counts.filter("count = 1")
        .groupBy(*SEGMENT_KEY_COLUMNS)
        .agg(F.collect_list("span").alias("spans"))
    )


def _resolve_final_level(segments: DataFrame, window: int) -> DataFrame:
    """Return, per document, the candidate spans (`suspects`) and the first occurrences among them (`firsts`)."""
    # Among identical segments, only the earliest can contain a first occurrence.
    distinct_segments = (
        segments.groupBy("text")
        .agg(F.min(F.struct(*SEGMENT_KEY_COLUMNS)).alias("place"))
        .select("text", "place.*")
    )
    hashes = ["hash", "second_hash"]
    location = F.struct(
        *DOC_KEY_COLUMNS, F.expr("span + shiftleft(origin, 32) AS first")
    )
    first_occurrences = (
        _windows(distinct_segments, [window], window, hashes)
        .groupBy(*hashes)
        .agg(F.min(location).alias("place"))
    )
    candidates = map_batches(
        segments,
        partial(_emit_full_segment_spans, window=window),
        f"{DOC_KEY_SCHEMA}, suspect bigint",
    )
    marks = candidates.unionByName(
        first_occurrences.select("place.*"), allowMissingColumns=True
    ).groupBy(*DOC_KEY_COLUMNS)
    return marks.agg(
        F.collect_set("suspect").alias("suspects"),
        F.collect_list("first").alias("firsts"),
    )


def _windows(
    segments: DataFrame, lengths: list[int], window: int, hashes: list[str]
) -> DataFrame:
    """Return the `hashes` of windows of length `lengths[-1]`, each with the `span` of full windows it represents."""
    schema = ", ".join(
        [DOC_KEY_SCHEMA, *(f"{name} bigint" for name in ["origin", "span", *hashes])]
    )
    hash_batch = partial(
        _hash_level_windows, lengths=lengths, window=window, hash_count=len(hashes)
    )
    return map_batches(segments, hash_batch, schema)


def _hash_level_windows(
    segments: pa.RecordBatch, lengths: list[int], window: int, hash_count: int
) -> Iterator[list]:
    word_hashes = hash_words(Ragged.of_texts(segments["text"]))
    counts = np.maximum(word_hashes.lengths - window + 1, 0)
    full_starts = concat_ranges(word_hashes.offsets[:-1], counts)
    if not len(full_starts):
        return
    seed_hashes = hash_windows(
        word_hashes.values,
        np.arange(len(word_hashes.values) - lengths[0] + 1),
        lengths[0],
    )
    starts = find_minimizers(seed_hashes, window - lengths[0] + 1)[full_starts]
    for shorter, longer in pairwise(lengths):
        # Extend the sub-window to the right if it fits within the full window, otherwise to the left.
        starts = np.where(
            starts + longer <= full_starts + window,
            starts,
            np.maximum(starts + shorter - longer, full_starts),
        )
    run_starts = np.flatnonzero(changes(starts))
    rows = np.repeat(np.arange(len(counts)), counts)[run_starts]
    yield [
        *(segments[name].take(rows) for name in SEGMENT_KEY_COLUMNS),
        pack_spans(
            full_starts[run_starts] - word_hashes.offsets[rows],
            np.diff(run_starts, append=len(full_starts)),
        ),
        *(
            hash_windows(
                word_hashes.values, starts[run_starts], lengths[-1], seed + 1
            ).view(np.int64)
            for seed in range(hash_count)
        ),
    ]


def _slice_candidate_segments(segments: pa.RecordBatch, window: int) -> Iterator[list]:
    """Extract the text of each maximal run of full windows that are still candidates."""
    texts = Ragged.of_texts(segments["text"])
    words = find_words(texts)
    spans = flatten_spans(segments["spans"])
    is_candidate = coverage_mask(
        len(words.starts),
        words.offsets[:-1],
        np.maximum(np.diff(words.offsets) - window + 1, 0),
    )
    is_candidate &= ~coverage_mask(
        len(words.starts), words.offsets[spans.rows] + spans.starts, spans.counts
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    origins = segments["origin"].to_numpy()[rows] + starts - words.offsets[rows]
    candidate_texts = texts.slices(
        words.starts[starts], words.ends[ends + window - 2] - words.starts[starts]
    )
    yield [
        *(segments[name].take(rows) for name in DOC_KEY_COLUMNS),
        origins,
        candidate_texts.to_binary(),
    ]


def _emit_full_segment_spans(segments: pa.RecordBatch, window: int) -> Iterator[list]:
    counts = np.maximum(
        np.diff(find_words(Ragged.of_texts(segments["text"])).offsets) - window + 1, 0
    )
    yield [
        *(segments[name] for name in DOC_KEY_COLUMNS),
        pack_spans(segments["origin"].to_numpy(), counts),
    ]


def _find_repeated_starts(
    word_hashes: Ragged, suspects: Spans, firsts: Spans, window: int
) -> np.ndarray:
    """Return the start offsets of candidate windows, excluding those that first occur in the same document."""

    def hash_span_windows(spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        starts = concat_ranges(
            word_hashes.offsets[spans.rows] + spans.starts, spans.counts
        )
        rows = np.repeat(spans.rows, spans.counts)
        return (
            starts,
            hash_windows(word_hashes.values, starts, window).view(np.int64) + rows,
        )

    starts, hashes = hash_span_windows(suspects)
    return starts[~np.asarray(pc.is_in(hashes, pa.array(hash_span_windows(firsts)[1])))]


def _remove_words(
    text: pa.Array, suspects: pa.ListArray, firsts: pa.ListArray, window: int
) -> list:
    texts = Ragged.of_texts(text)
    words = find_words(texts)
    duplicate_starts = _find_repeated_starts(
        hash_words(texts), flatten_spans(suspects), flatten_spans(firsts), window
    )
    is_removed = coverage_mask(len(words.starts), duplicate_starts, window)
    runs, removed_counts = find_removed_runs(Ragged(is_removed, words.offsets))
    kept_words = texts.slices(
        words.starts[~is_removed], (words.ends - words.starts)[~is_removed]
    ).to_binary()
    word_counts = np.diff(words.offsets)
    words_by_doc = pa.ListArray.from_arrays(
        lengths_to_offsets(word_counts - removed_counts).astype(np.int32), kept_words
    )
    return [
        pc.binary_join(words_by_doc, pa.scalar(b" ")),
        runs,
        word_counts,
        removed_counts,
    ]
