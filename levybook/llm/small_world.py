"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018), stored in flat arrays.

Nodes are numbered in their random insertion order, so each higher layer is a shorter prefix of the nodes and node 0
is the entry point. A shard is small enough to find a new node's nearest predecessors with a matrix product, which
replaces the paper's search during insertion. Neighbours are then selected with the paper's heuristic.
"""

from typing import NamedTuple

import numpy as np

from levybook.llm.batches import changes

# Memory usage scales with the batch size times the shard size.
ROWS_PER_BATCH = 128
CANDIDATES_PER_LINK = 4


class Graph(NamedTuple):
    """HNSW graph. `neighbours` has one row per node and layer, bottom layer first, padded with the node's own index."""

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, links: int) -> "Graph":
        """Build from distinct, shuffled vectors. Each node selects `links` neighbours and keeps up to twice as many."""
        sizes = [len(vectors)]
        while sizes[-1] > links:
            sizes.append(sizes[-1] // links)
        centred = vectors - np.median(vectors, axis=0)
        layers = [_build_layer(centred[:size], links) for size in sizes]
        return cls(
            vectors,
            np.array(sizes, np.int32),
            np.concatenate(layers).astype(np.int32).ravel(),
        )

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` nearest nodes found for each query by top-down best-first search, padded with -1."""
        layers = np.split(
            self.neighbours.reshape(self.layer_sizes.sum(), -1),
            np.cumsum(self.layer_sizes)[:-1],
        )
        nearest = np.zeros((len(queries), 1), np.int64)
        for level in reversed(range(len(layers))):
            nearest = self._search_layer(
                layers[level], queries, nearest[:, 0], 1 if level else beam
            )
        return nearest

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run beam search for all queries in lockstep. Each step expands the nearest unexpanded node in each beam."""
        nodes = np.full((len(queries), beam), -1)
        distances = np.full((len(queries), beam), np.inf)
        nodes[:, 0], distances[:, 0] = entry_points, squared_norms(
            self.vectors[entry_points] - queries
        )
        is_unexpanded = nodes >= 0
        is_visited = np.zeros((len(queries), len(layer)), bool)
        is_visited[np.arange(len(queries)), entry_points] = True
        while len(active := np.flatnonzero(is_unexpanded.any(axis=1))):
            best = is_unexpanded[active].argmax(axis=1)
            is_unexpanded[active, best] = False
            candidates = layer[nodes[active, best]]
            is_new = ~is_visited[active[:, None], candidates]
            is_visited[active[:, None], candidates] = True
            new_distances = np.full(candidates.shape, np.inf)
            new_distances[is_new] = squared_norms(
                self.vectors[candidates[is_new]]
                - queries[active[np.nonzero(is_new)[0]]]
            )
            order = np.argsort(
                np.hstack([distances[active], new_distances]), axis=1, kind="stable"
            )[:, :beam]
            for beam_values, new_values in (
                (nodes, np.where(is_new, candidates, -1)),
                (distances, new_distances),
                (is_unexpanded, is_new),
            ):
                beam_values[active] = np.take_along_axis(
                    np.hstack([beam_values[active], new_values]), order, axis=1
                )
        return nodes


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


def _build_layer(vectors: np.ndarray, links: int) -> np.ndarray:
    count = len(vectors)
    max_candidates = CANDIDATES_PER_LINK * links
    nodes = np.arange(count)
    norms = squared_norms(vectors)
    predecessors = np.repeat(nodes[:, None], max_candidates, axis=1)
    for start in range(0, count, ROWS_PER_BATCH):
        batch = nodes[start : start + ROWS_PER_BATCH]
        end = batch[-1] + 1
        distances = vectors[batch] @ vectors[:end].T
        np.subtract(norms[:end] / 2, distances, out=distances)
        distances[:, start:][batch >= batch[:, None]] = np.inf
        nearest = np.argpartition(distances, min(max_candidates, end) - 1, axis=1)[
            :, :max_candidates
        ]
        predecessors[batch, : nearest.shape[1]] = np.minimum(nearest, batch[:, None])
    selected = _select_neighbours(vectors, predecessors, links)

    # Make links bidirectional. A node with too many selects among the nearest using the same heuristic.
    src, dst = np.repeat(nodes, links), selected.ravel()
    edge_distances = np.stack(
        [squared_norms(vectors[column] - vectors) for column in selected.T], axis=1
    ).ravel()
    src, dst, edge_distances = (
        np.concatenate([forward[src != dst], reverse[src != dst]])
        for forward, reverse in ((src, dst), (dst, src), (edge_distances,) * 2)
    )
    order = np.lexsort((edge_distances, src))
    src, dst, ranks = src[order], dst[order], np.arange(len(src))
    ranks -= np.maximum.accumulate(ranks * changes(src))
    candidates = np.repeat(nodes[:, None], max_candidates, axis=1)
    candidates[src[ranks < max_candidates], ranks[ranks < max_candidates]] = dst[
        ranks < max_candidates
    ]
    return _select_neighbours(vectors, candidates, 2 * links)


def _select_neighbours(
    vectors: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select `count` neighbours per node using the HNSW diversity heuristic.

    Candidates closer to the node than to any already selected neighbour come first, followed by the nearest of the
    rest. Such links point in different directions, so they also connect separate clusters.
    """
    selected = np.empty((len(vectors), count), np.int64)
    for start in range(0, len(vectors), ROWS_PER_BATCH):
        nodes = np.arange(start, min(start + ROWS_PER_BATCH, len(vectors)))
        offsets = vectors[candidates[nodes]] - vectors[nodes, None]
        order = np.argsort(squared_norms(offsets), axis=1)
        ranked = np.take_along_axis(candidates[nodes], order, axis=1)
        offsets = offsets[nodes[:, None] - start, order]
        # Candidate j occludes candidate i if i is closer to j than to the node.
        is_occluded = (
            2 * (offsets @ offsets.transpose(0, 2, 1))
            > squared_norms(offsets)[:, None, :]
        )
        is_valid = ranked != nodes[:, None]
        is_diverse = np.zeros(ranked.shape, bool)
        for rank in range(ranked.shape[1]):
            is_diverse[:, rank] = is_valid[:, rank] & ~(
                is_occluded[:, rank] & is_diverse
            ).any(axis=1)
        preferred = np.argsort(2 - is_valid - is_diverse, axis=1, kind="stable")[
            :, :count
        ]
        selected[nodes] = np.take_along_axis(ranked, preferred, axis=1)
    return selected
