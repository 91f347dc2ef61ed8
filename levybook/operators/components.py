"""Connected components by iterative graph contraction, with a map-side combiner.

In each iteration, a task merges the nodes connected within its partition into one root, the node with the
smallest hash. A node assigned different roots by different tasks links those roots, and these links are the
edges of the next iteration. For any graph, an iteration removes at least the nodes whose neighbours all have
smaller hashes and never adds edges, so chains and hubs of any size converge in a logarithmic number of iterations.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from levybook.operators.skew import salted_join
from levybook.runtime import (
    materialize,
    create_scratch_folder,
    register_pickle_by_value,
    work_folder,
)
from levybook.sources.files import store_parquet

register_pickle_by_value(__name__)

# A task merges edges in chunks of about this many bytes, which bounds memory even if node IDs are long strings.
COMBINED_BYTES = 16_000_000
# Rows per output batch. Capped because each row repeats a root ID that may be much longer than its node ID.
MERGES_PER_BATCH = 5_000


def build_shared_key_edges(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all nodes that share the same non-null `keys`.

    Each node is linked only to the smallest node in its group, so n nodes produce n edges instead of n^2 / 2.
    """
    node_keys = materialize(
        df.select(F.col(node_col).alias("a"), *keys).dropna().distinct()
    )
    hubs = (
        node_keys.groupBy(*keys)
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b != last")
    )
    return salted_join(node_keys, hubs, keys, "inner").select("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` linked to another by an edge (`a`, `b`), with a representative node as its `component`."""
    # Write each iteration to Parquet. A checkpoint would retain the plan's size estimate, which every iteration's
    # joins multiply, and after a dozen iterations the optimizer would spend hours computing those estimates.
    with work_folder(edges.sparkSession, "components") as folder:
        merge_history: list[DataFrame] = []
        multi_root_count = None
        while multi_root_count != 0:
            observation = Observation()
            node_roots = _find_local_roots(edges).observe(
                observation, F.count_if(F.size("roots") > 1).alias("nodes")
            )
            node_roots = store_parquet(
                node_roots, f"{folder}/roots-{len(merge_history)}"
            ).rows
            merge_history.append(node_roots.select("node", "target"))
            edges, multi_root_count = (
                node_roots.selectExpr("explode(roots) AS a", "target AS b"),
                observation.get["nodes"],
            )

        labels = merge_history.pop().toDF("node", "component")
        for merges in reversed(merge_history):
            labelled = salted_join(merges, labels.toDF("target", "component"), "target")
            labels = labelled.selectExpr(
                "node", "coalesce(component, target) AS component"
            )
        return store_parquet(
            labels, f"{create_scratch_folder(edges.sparkSession, 'components')}/labels"
        ).rows


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column. An isolated node is its own component."""
    labelled = salted_join(
        df, connected_components(edges).withColumnRenamed("node", node_col), node_col
    )
    return labelled.withColumn("component", F.coalesce("component", node_col))


def _find_local_roots(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `roots` (at most one per edge chunk) and the `target` root it merges into."""
    unique_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    hashed = unique_edges.selectExpr(
        "a", "b", "xxhash64(a) AS hash_a", "xxhash64(b) AS hash_b"
    )
    merges = hashed.mapInArrow(
        _merge_edge_batches, unique_edges.toDF("node", "root").schema
    )
    min_hash_root = F.expr(
        "array_min(transform(roots, root -> named_struct('hash', xxhash64(root), 'root', root))).root"
    )
    return (
        merges.groupBy("node")
        .agg(F.collect_set("root").alias("roots"))
        .withColumn("target", min_hash_root)
    )


def _merge_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= COMBINED_BYTES:
            yield from _merge_connected(pa.Table.from_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _merge_connected(pa.Table.from_batches(buffer))


def _merge_connected(edges: pa.Table) -> Iterator[pa.RecordBatch]:
    encoded = (
        pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])
        .dictionary_encode()
        .combine_chunks()
    )
    nodes = encoded.dictionary
    endpoints = encoded.indices.to_numpy()
    hashes = np.empty(len(nodes), np.int64)
    hashes[endpoints] = np.concatenate([edges["hash_a"], edges["hash_b"]])
    # Represent nodes by their hash rank to avoid copying string IDs again until output.
    hash_order = np.argsort(hashes)
    a, b = np.argsort(hash_order)[endpoints].reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    for start in range(0, len(nodes), MERGES_PER_BATCH):
        ranks = slice(start, start + MERGES_PER_BATCH)
        yield pa.record_batch(
            [nodes.take(hash_order[ranks]), nodes.take(hash_order[root[ranks]])],
            ["node", "root"],
        )
