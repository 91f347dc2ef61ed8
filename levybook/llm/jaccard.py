"""Exact Jaccard similarity join on word shingles, using a grouped prefix join (Bouros, Ge and Mamoulis, VLDB 2012).

With each set's shingles sorted by ascending frequency, two similar sets must share one of their first few shingles,
the prefix. Sets with the same size and prefix get the same result from every filter, so they form a group: groups
are paired and filtered first, then expanded into candidate pairs of members for verification.

Three optimizations keep the cost near linear:
  - Identical sets are deduplicated before the join.
  - A set with too many shingles that occur nowhere else cannot match. Counting shingles in a fixed fraction of the
    hash range proves this for most documents, which are pruned before the join.
  - For connected components, each group is first compared with the most central group for each prefix shingle. This
    connects most near-duplicates, after which only sets in different components are paired.

Many texts whose mutual similarity is just below the threshold still require pairwise comparison.
Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.llm.batches import (
    Ragged,
    changes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
)
from levybook.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    join_by_doc_key,
    select_keyed_bytes,
)
from levybook.llm.hashing import hash_windows, hash_words, mix
from levybook.llm.tables import (
    Store,
    materialize_for_application,
    read_corpus,
    workspace,
)
from levybook.operators.components import connected_components
from levybook.operators.keys import join_lookup
from levybook.operators.skew import (
    JoinSide,
    broadcast_or_salted_join,
    salted_join,
    salted_join_all,
)
from levybook.runtime import with_join_hint

SHINGLE_WORDS, THRESHOLD = 5, 0.8
# Sampled fraction of the hash range, as a multiple of the fraction of shingles in which similar sets may differ.
PROBE_MARGIN = 1.5
# The join on prefix shingles is many-to-many, so it uses a lower salting threshold than a lookup join.
HOT_BUCKET_ROWS = 2000
SET_HASH_COLUMNS = ["set_a", "set_b"]

# DuckDB reference query for `jaccard_components`.
LINKED_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.size + y.size - n)
),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


class SimilarityGraph(NamedTuple):
    """`members` maps each `doc_id` to its set's `class_id`. `pairs` holds classes `a` < `b` and their `similarity`."""

    members: DataFrame
    pairs: DataFrame


def find_similar_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Find the connected components of documents linked by a Jaccard similarity of at least `threshold`.

    A document's set holds its distinct n-grams of `shingle_words` words, with A-Z lowercased; a shorter text is a
    single shingle. Returns one row per input row with `doc_id`, DOC_KEY_COLUMNS, `n_shingles`, `component_id` (the
    component's smallest id), `is_first` (whether it is that document) and `is_linked` (whether it matches another row).

    Null or blank texts have an empty set and match nothing, and long texts are never truncated. Duplicate rows match
    each other. Rows that share an id are each compared by their own text, null ids sort last, and a component with
    only null ids has a null `component_id`. Other columns are ignored. Empty input produces empty output.
    """
    ratio = _to_fraction(threshold)
    with workspace(docs.sparkSession, "jaccard") as store:
        profiles, classes, sets = _prepare_sets(docs, shingle_words, ratio, store)
        members = sets.select("node", "group", "size", "shared_count", "prefix")
        edges = store(
            _verified(
                _find_central_candidates(members, ratio, store), sets, ratio, store
            ).select("a", "b")
        ).rows
        labels = connected_components(edges)
        candidates = _find_cross_component_candidates(
            join_lookup(members, labels, ["node"]), ratio, store
        )
        cross_edges = store(_verified(candidates, sets, ratio, store).select("a", "b"))
        if cross_edges.row_count:
            labels = connected_components(labels.toDF("a", "b").union(cross_edges.rows))

        linked = join_lookup(classes, labels, ["node"]).filter(
            "component IS NOT NULL OR copies > 1"
        )
        linked = store(
            linked.withColumn("component", F.coalesce("component", "node"))
        ).rows
        representatives = linked.groupBy("component").agg(
            F.min("first").alias("leader"), F.min("class_id").alias("smallest")
        )
        component_lookup = materialize_for_application(
            salted_join(linked, representatives, "component").select(
                *SET_HASH_COLUMNS, "leader", "smallest"
            ),
            "components",
        )
    return broadcast_or_salted_join(
        profiles, *component_lookup, SET_HASH_COLUMNS
    ).selectExpr(
        "doc_id",
        *DOC_KEY_COLUMNS,
        "size AS n_shingles",
        "if(leader IS NULL, doc_id, smallest) AS component_id",
        "leader IS NULL OR (leader.id = id AND leader.tag = tag) AS is_first",
        "leader IS NOT NULL AS is_linked",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row, the one with the smallest id, per component from `find_similar_components`.

    All columns are preserved. Rows without words match nothing and are all kept.
    """
    components = find_similar_components(docs, shingle_words, threshold)
    linked = materialize_for_application(
        components.filter("is_linked").select(*DOC_KEY_COLUMNS, "is_first").distinct(),
        "near-duplicates",
    )
    unmatched_docs, _ = join_by_doc_key(docs, with_join_hint(*linked), "anti")
    representatives, match_column = join_by_doc_key(
        docs, with_join_hint(linked.rows.filter("is_first"), linked.row_count), "inner"
    )
    return unmatched_docs.union(
        representatives.dropDuplicates([match_column]).drop(match_column)
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> SimilarityGraph:
    """Find all similar pairs of distinct shingle sets, identifying each set by its smallest `doc_id`.

    Edge cases are handled as in `find_similar_components`. Prefer that function when only the clusters are needed,
    since n near-duplicates produce about n^2 / 2 pairs.
    """
    ratio = _to_fraction(threshold)
    with workspace(docs.sparkSession, "jaccard") as store:
        profiles, classes, sets = _prepare_sets(docs, shingle_words, ratio, store)
        members = sets.select(
            "node", F.col("group").alias("cell"), "size", "shared_count", "prefix"
        )
        prefix_index = store(_build_prefix_index(members.drop("node").distinct())).rows
        candidates = _expand_cell_pairs(
            _find_cell_pairs(prefix_index, prefix_index, ratio), members, store
        ).filter("a != b")
        pairs = store(_verified(candidates, sets, ratio, store)).rows
        for endpoint in ("a", "b"):
            pairs = salted_join(
                pairs,
                classes.selectExpr(f"node AS {endpoint}", f"class_id AS id_{endpoint}"),
                endpoint,
            )
        pairs = materialize_for_application(
            pairs.selectExpr(
                "least(id_a, id_b) AS a", "greatest(id_a, id_b) AS b", "similarity"
            ),
            "links",
        )
        class_lookup = materialize_for_application(
            classes.select(*SET_HASH_COLUMNS, "class_id"), "classes"
        )
    labelled_docs = broadcast_or_salted_join(profiles, *class_lookup, SET_HASH_COLUMNS)
    return SimilarityGraph(
        labelled_docs.selectExpr("doc_id", "coalesce(class_id, doc_id) AS class_id"),
        pairs.rows,
    )


def jaccard_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents linked, directly or transitively, by a Jaccard similarity >= 0.85 on 4-word shingles."""
    components = find_similar_components(
        read_corpus(spark, tables_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")


def build_shingle_sets(text: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    texts = Ragged.of_texts(text)
    is_upper = texts.values - np.uint8(ord("A")) < 26
    words = hash_words(
        Ragged(texts.values | (is_upper.view(np.uint8) << 5), texts.offsets)
    )
    lengths = np.minimum(words.lengths, shingle_words)
    counts = (words.lengths - lengths + 1) * (lengths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    offsets = lengths_to_offsets(counts)
    hashes = np.empty(len(starts), np.uint64)
    for length in np.unique(lengths[lengths > 0]):
        length_mask = np.repeat(lengths == length, counts)
        hashes[length_mask] = hash_windows(words.values, starts[length_mask], length)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_new = changes(hashes)
    is_new[offsets[:-1][counts > 0]] = True
    return Ragged(hashes[is_new], lengths_to_offsets(is_new)[offsets])


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and be at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _prepare_sets(
    docs: DataFrame, shingle_words: int, ratio: Fraction, store: Store
) -> tuple[DataFrame, ...]:
    """Return three DataFrames: each row's set hash and `size`, distinct sets that may match, and join-ready sets."""
    min_overlap = (
        f"div({ratio.numerator} * size + {ratio.denominator - 1}, {ratio.denominator})"
    )
    texts = select_keyed_bytes(docs, F.col("doc_id").cast("bigint").alias("doc_id"))
    with workspace(docs.sparkSession, "probes") as temp_store:
        profile_batch = partial(
            _profile_sets,
            shingle_words=shingle_words,
            share=min(PROBE_MARGIN * float(1 - ratio), 1.0),
        )
        schema = f"doc_id bigint, {DOC_KEY_SCHEMA}, set_a bigint, set_b bigint, size bigint, probes array<bigint>"
        probed = temp_store(map_batches(texts, profile_batch, schema)).rows
        profiles = materialize_for_application(probed.drop("probes"), "profiles").rows
        probe_stats = probed.select(
            *DOC_KEY_COLUMNS, F.explode("probes").alias("shingle")
        ).groupBy("shingle")
        probe_stats = probe_stats.agg(
            F.count("*").alias("count"),
            *(F.min(name).alias(name) for name in DOC_KEY_COLUMNS),
        ).filter("count = 1")
        singleton_counts = probe_stats.groupBy(*DOC_KEY_COLUMNS).agg(
            F.count("*").alias("private")
        )
        candidate_docs = join_lookup(
            profiles, singleton_counts, DOC_KEY_COLUMNS
        ).filter(f"size > 0 AND size - nvl(private, 0) >= {min_overlap}")
        classes = candidate_docs.groupBy(*SET_HASH_COLUMNS).agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"),
            F.min("doc_id").alias("class_id"),
            F.count("*").alias("copies"),
        )
        classes = store(classes.withColumn("node", F.monotonically_increasing_id()))

    with workspace(docs.sparkSession, "shingles") as temp_store:
        representatives = broadcast_or_salted_join(
            texts,
            classes.rows.select("first.*", "node"),
            classes.row_count,
            DOC_KEY_COLUMNS,
            "inner",
        )
        explode_batch = partial(_explode_shingles, shingle_words=shingle_words)
        representatives = representatives.select("node", "text").dropDuplicates(
            ["node"]
        )
        shingles = temp_store(
            map_batches(
                representatives,
                explode_batch,
                "node bigint, size bigint, shingle bigint",
            )
        ).rows
        frequencies = temp_store(
            shingles.groupBy("shingle").count().filter("count > 1")
        ).rows
        # Shingles unique to one set sort first and match nothing, so only their count is kept.
        sorted_sets = salted_join(shingles, frequencies, "shingle", "inner").groupBy(
            "node", "size"
        )
        sorted_sets = sorted_sets.agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
        sets = sorted_sets.filter(f"size(shared) >= {min_overlap}").selectExpr(
            "*",
            "size(shared) AS shared_count",
            f"slice(shared, 1, size(shared) - {min_overlap} + 1) AS prefix",
        )
        return (
            profiles,
            classes.rows,
            store(sets.withColumn("group", F.xxhash64("size", "prefix"))).rows,
        )


def _build_prefix_index(groups: DataFrame) -> DataFrame:
    """Return one row per prefix `shingle`. `rest` counts the set's shingles from there on, which bounds the overlap."""
    entries = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
    return entries.withColumn("rest", F.expr("bigint(shared_count - place)")).drop(
        "prefix", "place", "shared_count"
    )


def _find_central_candidates(
    members: DataFrame, ratio: Fraction, store: Store
) -> DataFrame:
    """Pair each set with the first member of its own group and of each prefix shingle's central group.

    A shingle's central group is the one in which it appears earliest.
    """
    prefix_index = store(
        _build_prefix_index(
            members.groupBy("group", "size", "shared_count", "prefix").agg(
                F.min("node").alias("b")
            )
        )
    )
    centres = prefix_index.rows.groupBy("shingle").agg(
        F.min(F.struct(F.expr("size - rest AS skipped"), "b", "size", "rest")).alias(
            "other"
        )
    )
    paired = salted_join(prefix_index.rows, centres, "shingle", "inner")
    centre = F.when(_passes_positional_filter(ratio), F.col("other.b")).otherwise(
        F.col("b")
    )
    centres_by_group = paired.select(
        "group", F.explode(F.array("b", centre)).alias("b")
    ).distinct()
    expanded = salted_join(
        members.selectExpr("group", "node AS a"), centres_by_group, "group", "inner"
    )
    return expanded.filter("a != b").select("a", "b")


def _find_cross_component_candidates(
    members: DataFrame, ratio: Fraction, store: Store
) -> DataFrame:
    """Return all cross-component pairs of sets that pass the filters. A cell is a group's subset in one component."""
    component = F.coalesce("component", "node")
    members = store(
        members.withColumns(
            {"component": component, "cell": F.xxhash64("group", component)}
        )
    ).rows
    prefix_index = store(
        _build_prefix_index(members.drop("node", "group").distinct())
    ).rows

    # The smaller set of a pair must have enough remaining shingles to match a set of its own size.
    by_component = prefix_index.groupBy("shingle", "component").agg(
        F.count("*").alias("cells"),
        F.min(F.when(_meets_threshold("rest", "2 * size", ratio), F.col("size"))).alias(
            "least"
        ),
    )
    buckets = by_component.groupBy("shingle").agg(
        F.count("*").alias("components"),
        F.max(F.struct("cells", "component"))["component"].alias("largest"),
        F.min("least").alias("least"),
    )
    candidate_entries = salted_join(
        prefix_index, buckets.filter("components > 1"), "shingle", "inner"
    )
    candidate_entries = store(
        candidate_entries.filter(_meets_threshold("rest", "size + least", ratio))
    ).rows
    # Every pair has an endpoint outside its bucket's largest component, so that component is never self-joined.
    pairs = _find_cell_pairs(
        candidate_entries,
        candidate_entries.filter("component != largest"),
        ratio,
        "component != other.component",
    )
    return _expand_cell_pairs(pairs, members, store)


def _find_cell_pairs(
    left_entries: DataFrame,
    right_entries: DataFrame,
    ratio: Fraction,
    condition: str = "true",
) -> DataFrame:
    side = JoinSide(
        right_entries.select("shingle", F.struct("*").alias("other")), "inner"
    )
    joined = salted_join_all(
        left_entries, "shingle", side, hot_rows=HOT_BUCKET_ROWS
    ).filter(condition)
    filtered = joined.filter(_passes_positional_filter(ratio))
    return filtered.selectExpr(
        "least(cell, other.cell) AS cell_a", "greatest(cell, other.cell) AS cell_b"
    ).distinct()


def _expand_cell_pairs(
    cell_pairs: DataFrame, members: DataFrame, store: Store
) -> DataFrame:
    pairs = cell_pairs
    for endpoint in ("a", "b"):
        side = JoinSide(
            members.selectExpr(f"cell AS cell_{endpoint}", f"node AS {endpoint}"),
            "inner",
        )
        pairs = salted_join_all(
            store(pairs).rows, f"cell_{endpoint}", side, hot_rows=HOT_BUCKET_ROWS
        )
    return pairs.filter("cell_a != cell_b OR a < b").select("a", "b")


def _verified(
    candidates: DataFrame, sets: DataFrame, ratio: Fraction, store: Store
) -> DataFrame:
    """Return the candidate pairs `a`, `b` that meet the threshold, with their exact `similarity`."""
    pairs = store(candidates).rows
    endpoints = pairs.selectExpr("a", "b", "explode(array(a, b)) AS node")
    side = JoinSide(sets.select("node", "size", "shared"), "inner", repeats=False)
    pair_sets = salted_join_all(
        endpoints, "node", side, hot_rows=HOT_BUCKET_ROWS
    ).groupBy("a", "b")
    pair_sets = pair_sets.agg(
        F.collect_list("shared").alias("sets"), F.sum("size").alias("sizes")
    )
    overlaps = pair_sets.selectExpr(
        "a",
        "b",
        "sizes",
        "explode(array(bigint(size(array_intersect(sets[0], sets[1]))))) AS n",
    )
    return overlaps.filter(_meets_threshold("n", "sizes", ratio)).selectExpr(
        "a", "b", "n / (sizes - n) AS similarity"
    )


def _passes_positional_filter(ratio: Fraction) -> Column:
    """Check that an entry and `other` share their shingle early enough in both sets. Subsumes the length filter."""
    return _meets_threshold("least(rest, other.rest)", "size + other.size", ratio)


def _meets_threshold(overlap: str, total_size: str, ratio: Fraction) -> Column:
    """Check whether two sets with this overlap and total size meet the threshold, using integer arithmetic."""
    return F.expr(
        f"({overlap}) * {ratio.numerator + ratio.denominator} >= ({total_size}) * {ratio.numerator}"
    )


def _profile_sets(
    docs: pa.RecordBatch, shingle_words: int, share: float
) -> Iterator[list]:
    sets = build_shingle_sets(docs["text"], shingle_words)
    cumulative_sums = (
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
        for hashes in (sets.values, mix(sets.values))
    )
    is_probe = (sets.values >> 32) < share * (1 << 32)
    probes = Ragged(
        sets.values[is_probe].view(np.int64), lengths_to_offsets(is_probe)[sets.offsets]
    )
    digests = (np.diff(sums[sets.offsets]).view(np.int64) for sums in cumulative_sums)
    yield [
        docs["doc_id"],
        docs["id"],
        docs["tag"],
        *digests,
        sets.lengths,
        probes.to_list(),
    ]


def _explode_shingles(docs: pa.RecordBatch, shingle_words: int) -> Iterator[list]:
    sets = build_shingle_sets(docs["text"], shingle_words)
    yield [
        docs["node"].take(sets.rows),
        np.repeat(sets.lengths, sets.lengths),
        sets.values.view(np.int64),
    ]
