"""Approximate nearest neighbour search with one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so dense regions and duplicates cannot cause skew.
Each block of queries is searched against every shard, and the results are merged into the top k per query.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.llm.batches import Ragged, changes
from levybook.llm.small_world import ROWS_PER_BATCH, Graph, squared_norms
from levybook.llm.tables import materialize_for_application, read_corpus
from levybook.operators.keys import top_n_per_key

SHARD_ROWS, BLOCK_QUERIES = 12_000, 20_000
LINKS, BEAM = 16, 160
SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class VectorIndex(NamedTuple):
    """An index with one row of flat arrays per shard and vector dimension. It can be stored and searched repeatedly."""

    shards: DataFrame
    shard_count: int


def build_index(
    embeddings: DataFrame, shard_rows: int = SHARD_ROWS, links: int = LINKS
) -> VectorIndex:
    """Build a sharded index from `vec_id` and `embedding`. Identical vectors within a shard share one node.

    Rows are skipped if the id is null or the vector is null, empty, zero, or has a null or non-finite component. Rows
    are deduplicated by id, keeping the smallest vector. Other columns are ignored. The index may be empty.
    """
    if links < 2:
        raise ValueError("a node needs at least two links")
    shard_count = math.ceil(embeddings.count() / shard_rows) or 1
    sharded = _filter_valid_embeddings(embeddings).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(shard_count)).cast("int")
    )
    schema = (
        "length int, shard int, ids array<bigint>, id_offsets array<bigint>, "
        "vectors array<double>, layer_sizes array<int>, neighbours array<int>"
    )
    shards = sharded.repartitionById(shard_count, "shard").groupBy("length", "shard")
    return VectorIndex(
        materialize_for_application(
            shards.applyInArrow(lambda rows: _index_shard(rows, links), schema), "index"
        ).rows,
        shard_count,
    )


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, count: int = 10, beam: int | None = BEAM
) -> DataFrame:
    """Find each query's `count` approximate nearest neighbours of the same dimension, excluding its own id.

    The result has `query_id`, a 1-based `rank`, `vec_id`, and the Euclidean distance as `score`; ties go to the smaller
    id. A wider `beam` improves recall, and None runs an exact brute-force search. Invalid and duplicate queries are
    handled as in `build_index`.
    """
    block_count = math.ceil(queries.count() / BLOCK_QUERIES) or 1
    tile = F.expr(f"shard * {block_count} + block")
    query_blocks = _filter_valid_embeddings(queries).withColumn(
        "block", F.pmod(F.hash("vec_id"), F.lit(block_count))
    )
    query_blocks = query_blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(index.shard_count - 1)))
    )
    shards = index.shards.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    )
    query_blocks, shards = (
        side.withColumn("tile", tile).groupBy("length", "tile")
        for side in (query_blocks, shards)
    )
    search = partial(_search_shard, count=count, beam=beam and max(beam, count + 1))
    shard_results = query_blocks.cogroup(shards).applyInArrow(
        lambda block, shard: search(block, shard),
        "query_id bigint, vec_id bigint, score double",
    )
    merged = top_n_per_key(shard_results, ["query_id"], ["score", "vec_id"], count)
    return merged.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def measure_recall(
    index: VectorIndex, queries: DataFrame, count: int = 10, beam: int = BEAM
) -> float:
    """Return the fraction of the true nearest neighbours that approximate search finds, or 1 if there are none."""
    approximate = find_nearest_neighbours(index, queries, count, beam).select(
        "query_id", "vec_id", F.lit(1).alias("found")
    )
    compared = find_nearest_neighbours(index, queries, count, beam=None).join(
        approximate, ["query_id", "vec_id"], "left"
    )
    return compared.selectExpr("nvl(avg(nvl(found, 0)), 1)").first()[0]


def small_world_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of every embedding whose id is divisible by 100."""
    embeddings = read_corpus(spark, tables_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 100 = 0")
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    return (
        rows.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("length", F.size("embedding"))
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _index_shard(rows: pa.Table, links: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors, inverse_indices = np.unique(_to_matrix(rows), axis=0, return_inverse=True)
    order = np.random.default_rng(0).permutation(len(vectors))
    ids = Ragged.of_unordered(
        np.argsort(order)[inverse_indices.ravel()],
        rows["vec_id"].to_numpy(),
        len(vectors),
    )
    arrays = {
        "ids": ids.values,
        "id_offsets": ids.offsets,
        **Graph.build(vectors[order], links)._asdict(),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, array.size], array.ravel())
        for name, array in arrays.items()
    }
    return pa.table(
        {"length": rows["length"][:1], "shard": rows["shard"][:1], **list_columns}
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, count: int, beam: int | None
) -> pa.Table:
    if not len(block) or not len(shard):
        return SEARCH_RESULT_SCHEMA.empty_table()
    ids, graph = (
        cls(*(shard[name][0].values.to_numpy() for name in names))
        for cls, names in ((Ragged, ["ids", "id_offsets"]), (Graph, Graph._fields))
    )
    graph = graph._replace(vectors=graph.vectors.reshape(graph.layer_sizes[0], -1))
    result_batches = []
    for start in range(0, len(block), ROWS_PER_BATCH):
        query_batch = block[start : start + ROWS_PER_BATCH]
        queries, query_ids = _to_matrix(query_batch), query_batch["vec_id"].to_numpy()
        if beam:
            nodes = graph.search(queries, beam)
        else:
            sort_keys = (
                (ids.values[ids.offsets[:-1]], squared_norms(graph.vectors - query))
                for query in queries
            )
            nodes = np.stack([np.lexsort(key)[: count + 1] for key in sort_keys])
        rows = np.nonzero(nodes >= 0)[0]
        nodes = nodes[nodes >= 0]
        scores = np.sqrt(squared_norms(graph.vectors[nodes] - queries[rows]))
        candidate_ids = ids.slices(
            ids.offsets[nodes], np.minimum(ids.lengths[nodes], count + 1)
        )
        pair_query_ids = np.repeat(query_ids[rows], candidate_ids.lengths)
        scores = np.repeat(scores, candidate_ids.lengths)
        order = np.lexsort((candidate_ids.values, scores, pair_query_ids))
        order = order[(candidate_ids.values != pair_query_ids)[order]]
        positions = np.arange(len(order))
        order = order[
            positions
            - np.maximum.accumulate(positions * changes(pair_query_ids[order]))
            < count
        ]
        result_batches.append(
            pa.record_batch(
                [pair_query_ids[order], candidate_ids.values[order], scores[order]],
                SEARCH_RESULT_SCHEMA,
            )
        )
    return pa.Table.from_batches(result_batches)
