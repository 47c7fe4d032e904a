"""Hierarchical navigable small-world (HNSW) graph for a single shard, stored in flat arrays.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs", 2018. Nodes arrive in random order and each layer is a
prefix of them, so layers need no membership lists and node 0 is the entry point. Insertions and
queries are processed in vectorised batches, which keeps the loops inside NumPy.
"""

from dataclasses import dataclass

import numpy as np

from ridgeline.llm import arrays

_NO_NODE = -1
_CELLS_AT_ONCE = 2**21
_CELLS_IN_CACHE = 2**15


@dataclass(frozen=True)
class Graph:
    """HNSW index; `neighbours` holds a fixed-width adjacency list for each node in each layer."""

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, candidates: int) -> "Graph":
        """Build the graph, linking each vector to `links` of its `candidates` nearest predecessors."""
        sizes = [len(vectors)]
        while sizes[-1] > links:
            sizes.append(-(-sizes[-1] // links))
        layers = [
            _build_layer(vectors[:size], links, candidates).ravel() for size in sizes
        ]
        return cls(
            vectors, np.array(sizes, np.int32), np.concatenate(layers).astype(np.int32)
        )

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to `beam_width` approximate nearest nodes per query, with squared distances.

        Unfilled slots have an infinite distance.
        """
        adjacency = self.neighbours.reshape(self.layer_sizes.sum(), -1)
        base_layer, *upper_layers = np.split(
            adjacency, np.cumsum(self.layer_sizes)[:-1]
        )
        entry_points = np.zeros(len(queries), np.int64)
        for layer in reversed(upper_layers):
            entry_points = self._walk(layer, queries, entry_points, 1)[0][:, 0]
        return self._walk(
            base_layer, queries, entry_points, min(beam_width, len(base_layer))
        )

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer, expanding each query's nearest unexplored node until none remain."""
        all_query_ids = np.arange(len(queries))
        nodes = np.full((len(queries), beam_width), _NO_NODE, np.int32)
        distances = np.full(nodes.shape, np.inf)
        nodes[:, 0], distances[:, 0] = entry_points, _squared_distances(
            self.vectors, entry_points, queries, all_query_ids
        )
        unexplored = distances.copy()
        # _NO_NODE indexes the extra last column, so padding always counts as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, _NO_NODE] = visited[all_query_ids, entry_points] = True

        while len(active := np.flatnonzero(np.isfinite(unexplored.min(1)))):
            nearest = unexplored[active].argmin(1)
            unexplored[active, nearest] = np.inf
            neighbours = layer[nodes[active, nearest]]
            row, column = np.nonzero(~visited[active[:, None], neighbours])
            query_ids = active[row]
            node_ids = neighbours[row, column]
            visited[query_ids, node_ids] = True
            new_distances = np.full(neighbours.shape, np.inf)
            new_distances[row, column] = _squared_distances(
                self.vectors, node_ids, queries, query_ids
            )
            improved = new_distances.min(1) < distances[active].max(1)
            active = active[improved]
            neighbours = neighbours[improved]
            new_distances = new_distances[improved]
            top_k = np.argpartition(
                np.hstack([distances[active], new_distances]), beam_width - 1
            )[:, :beam_width]
            flat_indices = (
                top_k + (beam_width + layer.shape[1]) * np.arange(len(active))[:, None]
            )
            for current, new in (
                (nodes, neighbours),
                (distances, new_distances),
                (unexplored, new_distances),
            ):
                current[active] = np.hstack([current[active], new]).take(flat_indices)
        return nodes, distances


def _squared_distances(
    vectors: np.ndarray, node_ids: np.ndarray, points: np.ndarray, point_ids: np.ndarray
) -> np.ndarray:
    """Compute row-wise squared distances between `vectors[node_ids]` and `points[point_ids]`."""
    distances = np.empty(len(node_ids))
    batch_size = max(_CELLS_IN_CACHE // vectors.shape[1], 1)
    for start in range(0, len(node_ids), batch_size):
        batch = slice(start, start + batch_size)
        diffs = vectors.take(node_ids[batch], 0)
        diffs -= points.take(point_ids[batch], 0)
        distances[batch] = np.einsum("ij,ij->i", diffs, diffs)
    return distances


def _build_layer(vectors: np.ndarray, links: int, candidates: int) -> np.ndarray:
    """Link each node to earlier nodes and add reverse edges, keeping at most 2 x `links` per node."""
    forward_edges = _select_diverse_neighbours(
        vectors, _find_nearest_predecessors(vectors, candidates), links
    )
    node_ids, column = np.nonzero(forward_edges != _NO_NODE)
    neighbour_ids = forward_edges[node_ids, column]
    distances = _squared_distances(vectors, neighbour_ids, vectors, node_ids)
    source = np.append(node_ids, neighbour_ids)
    target = np.append(neighbour_ids, node_ids)
    order = np.lexsort([np.tile(distances, 2), source])
    source, target = source[order], target[order]

    rank = arrays.ranges(0, np.bincount(source, minlength=len(vectors)))
    adjacency = np.full((len(vectors), 4 * links), _NO_NODE)
    within_limit = rank < adjacency.shape[1]
    adjacency[source[within_limit], rank[within_limit]] = target[within_limit]
    return _select_diverse_neighbours(vectors, adjacency, 2 * links)


def _find_nearest_predecessors(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the `k` nearest earlier nodes for each node, sorted by ascending distance.

    Shard size is bounded, so a matrix product is faster than a graph search.
    """
    centred = vectors - vectors.mean(0)
    squared_norms = np.einsum("ij,ij->i", centred, centred)
    nearest = np.full((len(vectors), k), _NO_NODE)
    batch_size = max(_CELLS_AT_ONCE // len(vectors), 1)
    for start in range(0, len(vectors), batch_size):
        end = min(start + batch_size, len(vectors))
        distances = (-2 * centred[start:end]) @ centred[:end].T + squared_norms[:end]
        distances[:, start:][np.triu_indices(end - start)] = np.inf
        width = min(k, end)
        top_k = np.argpartition(distances, width - 1)[:, :width]
        top_k = np.take_along_axis(
            top_k, np.take_along_axis(distances, top_k, 1).argsort(1), 1
        )
        nearest[start:end, :width] = np.where(
            top_k < np.arange(start, end)[:, None], top_k, _NO_NODE
        )
    return nearest


def _select_diverse_neighbours(
    vectors: np.ndarray, candidate_ids: np.ndarray, k: int
) -> np.ndarray:
    """Select `k` neighbours per node from candidates sorted by ascending distance.

    Candidates closer to the node than to any already selected neighbour take priority, which
    preserves edges out of dense clusters. The nearest pruned candidates fill any remaining slots.
    """
    selected = np.empty((len(candidate_ids), k), np.int64)
    width = candidate_ids.shape[1]
    batch_size = max(_CELLS_AT_ONCE // (width * max(width, vectors.shape[1])), 1)
    for start in range(0, len(candidate_ids), batch_size):
        batch = candidate_ids[start : start + batch_size]
        diffs = vectors[batch] - vectors[start : start + batch_size, None]
        dot_products = diffs @ diffs.transpose(0, 2, 1)
        pruned = batch == _NO_NODE
        for i in range(width):
            dominated = 2 * dot_products[:, i, i + 1 :] > dot_products[:, i, i, None]
            pruned[:, i + 1 :] |= dominated & ~pruned[:, i, None]
        order = np.argsort(pruned, axis=1, kind="stable")[:, :k]
        selected[start : start + batch_size] = np.take_along_axis(batch, order, 1)
    return selected
