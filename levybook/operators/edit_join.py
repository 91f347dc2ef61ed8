"""Edit-distance similarity self-join that avoids comparing all pairs of strings.

If a string is split into k+1 segments, at least one survives k edits unchanged and near its original position
(Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Strings therefore only need to be compared within buckets
that share a segment.

A common segment such as "HOLDINGS LLC" produces an oversized bucket. Since all its strings share that segment,
matching strings are still within k edits once it is removed, so the bucket can be split by the same rule. This
repeats until no bucket is oversized, without losing any matches.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levybook.operators.skew import JoinSide, salted_join_all
from levybook.runtime import with_join_hint, materialize, materialize_and_count

BUCKET_SIZE = 64


def find_similar_pairs(
    df: DataFrame,
    blocking_keys: Sequence[str],
    text_col: str,
    max_edits: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return the distinct string pairs `a` < `b` within `max_edits` in each block, with their distance as `edits`."""
    distinct_texts = (
        df.select(*blocking_keys, F.col(text_col).alias("text"))
        .dropna(subset="text")
        .distinct()
    )
    texts = materialize(distinct_texts.withColumn("pairs", _bigram_bitmask("text")))
    # Emit each string once as an anchor (the indexed side), and once per length difference to probe shorter anchors.
    entries = texts.selectExpr(
        "*", f"explode(sequence(0, {max_edits})) AS excess"
    ).withColumns(
        {
            "rest": F.col("text"),
            "anchor": F.col("excess") == 0,
            "bucket": F.xxhash64(*blocking_keys, F.length("text") - F.col("excess")),
        }
    )
    matches = []
    while True:
        entries = _split_buckets(entries, [*blocking_keys, "text", "pairs"], max_edits)
        anchors = entries.filter("anchor")
        sizes = anchors.filter(F.length("rest") > max_edits).groupBy("bucket").count()
        oversized, oversized_count = materialize_and_count(
            sizes.filter(F.col("count") > bucket_size).select("bucket")
        )
        if not oversized_count:
            matches.append(_compare_within_buckets(entries, blocking_keys, max_edits))
            return reduce(DataFrame.union, matches).distinct()
        oversized = with_join_hint(oversized, oversized_count)
        matches.append(
            _compare_within_buckets(
                entries.join(oversized, "bucket", "anti"), blocking_keys, max_edits
            )
        )
        entries = materialize(entries.join(oversized, "bucket", "semi"))


def _bigram_bitmask(text_col: str) -> Column:
    """Return a 64-bit mask of the string's hashed character bigrams. One edit clears at most two bits."""
    bigrams = F.regexp_extract_all(text_col, F.lit("(?s)(?=(..))."), 1)
    return F.aggregate(
        bigrams,
        F.lit(0).cast("bigint"),
        lambda mask, bigram: mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash(bigram))
        ),
    )


def _split_buckets(
    entries: DataFrame, passthrough_cols: Sequence[str], max_edits: int
) -> DataFrame:
    """Bucket each entry by every segment of `rest` it could share with an anchor, and remove that segment."""
    segment_count = max_edits + 1
    shifts_sql = ", ".join(
        f"struct({segment}, {shift})"
        for segment in range(segment_count)
        for shift in range(-segment, segment + 1)
    )
    anchor_length = "(length(rest) - excess)"
    return (
        entries.selectExpr("*", f"inline(array({shifts_sql})) AS (part, shift)")
        # At least one unchanged segment has no more edits than segments on each side of it.
        .filter(f"abs(shift - excess) <= {max_edits} - part AND {anchor_length} >= 0")
        .selectExpr(
            "*",
            f"int(part * {anchor_length} DIV {segment_count}) + shift AS start",
            f"int((part + 1) * {anchor_length} DIV {segment_count}) + shift AS stop",
        )
        .filter("start >= 0 AND stop <= length(rest)")
        .selectExpr(
            *passthrough_cols,
            "excess",
            "concat(left(rest, start), substring(rest, stop + 1)) AS rest",
            "anchor AND shift = 0 AS anchor",
            "xxhash64(bucket, part, substring(rest, start + 1, stop - start)) AS bucket",
        )
    )


def _compare_within_buckets(
    entries: DataFrame, blocking_keys: Sequence[str], max_edits: int
) -> DataFrame:
    anchors = entries.filter("anchor").selectExpr(
        "bucket", *(f"{x} AS other_{x}" for x in [*blocking_keys, "text", "pairs"])
    )
    bigram_filter = f"greatest(bit_count(pairs & ~other_pairs), bit_count(other_pairs & ~pairs)) <= {2 * max_edits}"
    # Equal-length strings match in both directions, so keep only one.
    candidate_filter = " AND ".join(
        [
            bigram_filter,
            "(excess > 0 OR text > other_text)",
            *(f"{x} <=> other_{x}" for x in blocking_keys),
        ]
    )
    return (
        salted_join_all(
            entries, "bucket", JoinSide(anchors.hint("merge"), "inner", repeats=False)
        )
        .filter(candidate_filter)
        .selectExpr(
            *blocking_keys,
            "least(text, other_text) AS a",
            "greatest(text, other_text) AS b",
        )
        # levenshtein returns -1 when the distance exceeds the threshold.
        .withColumn("edits", F.levenshtein("a", "b", max_edits))
        .filter("edits > 0")
    )
