"""An exact k-nearest-neighbour join for low-dimensional vectors.

The space is partitioned into cells with roughly equal point counts. The first cogroup searches
each query's own cell, which bounds the distance to its k-th neighbour. The second searches only
the other cells within that distance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ridgeline.operators.ordered import top_n_per_key
from ridgeline.runtime.scratch import checkpoint
from ridgeline.runtime.session import max_group_rows, shuffle_partitions

# Together these cap the sample used to choose splits, and therefore the broadcast list of cells, at
# about a million rows. They affect load balancing only, never the result.
_SAMPLE_PER_CELL = 64
_MAX_CELLS = 16_384

_POINTS_PER_LEAF = 96
_QUERIES_PER_BLOCK = 1024


def nearest_neighbours(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Return the `k` points nearest to each query by Euclidean distance.

    Both inputs have a unique long `id` and a `vector` of doubles. The result has `query`, `point`,
    `distance` and `place` (the 1-based rank).
    """
    # Points with identical vectors are interchangeable, so at most k of them are needed.
    points = checkpoint(top_n_per_key(points, ["vector"], ["id"], k).drop("place"))
    cells = _partition_into_cells(points, k)

    def assign_cells(vectors: pa.Array) -> pa.Array:
        cell_ids = np.empty(len(vectors), np.int32)
        for cell, indices in cells.homes(_to_matrix(vectors)):
            cell_ids[indices] = cell.start
        return pa.array(cell_ids)

    def find_cells_in_radius(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        cell_ids = [[] for _ in range(len(vectors))]
        for cell, indices in cells.within(_to_matrix(vectors), radii.to_numpy()):
            for query in indices:
                cell_ids[query].append(cell.start)
        return pa.array(cell_ids, pa.list_(pa.int32()))

    cell_id = arrow_udf(assign_cells, "int")("vector")
    points = points.withColumn("cell", cell_id)
    queries = checkpoint(queries.withColumn("cell", cell_id))
    local_matches = checkpoint(
        _search_cells(queries.withColumn("radius", lit(math.inf)), points, k)
    )

    radius = when(F.count("*") == k, F.max("distance")).otherwise(math.inf)
    radii = local_matches.groupBy(col("query").alias("id")).agg(radius.alias("radius"))
    candidate_cells = arrow_udf(find_cells_in_radius, "array<int>")("vector", "radius")
    other_cells = explode(array_remove(candidate_cells, col("cell")))
    probes = queries.join(radii.hint("merge"), "id").withColumn("cell", other_cells)
    other_matches = _search_cells(checkpoint(probes), points, k)
    return top_n_per_key(
        local_matches.union(other_matches), ["query"], ["distance", "point"], k
    )


@dataclass(frozen=True)
class _Box:
    """A k-d tree node: the bounding box of the points from `start` to `stop` in tree order."""

    start: int
    stop: int
    corners: np.ndarray
    axis: int = 0
    cut: float = 0.0
    halves: tuple["_Box", ...] = ()

    def homes(self, vectors: np.ndarray) -> Iterator[tuple["_Box", np.ndarray]]:
        """Route vectors down the tree and yield each leaf reached with its vectors' indices."""
        stack = [(self, np.arange(len(vectors)))]
        while stack:
            box, indices = stack.pop()
            if len(indices) and box.halves:
                above_split = vectors[indices, box.axis] > box.cut
                stack += zip(box.halves, (indices[~above_split], indices[above_split]))
            elif len(indices):
                yield box, indices

    def within(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple["_Box", np.ndarray]]:
        """Yield each leaf strictly within any vector's radius, with those vectors' indices."""
        stack = [(self, np.arange(len(vectors)))]
        while stack:
            box, indices = stack.pop()
            offsets = vectors[indices] - vectors[indices].clip(*box.corners)
            indices = indices[np.linalg.norm(offsets, axis=1) < radii[indices]]
            if len(indices) and box.halves:
                stack += [(child, indices) for child in box.halves]
            elif len(indices):
                yield box, indices


def _build_tree(
    vectors: np.ndarray, max_leaf_size: int, min_leaf_size: int, tight: bool
) -> tuple[_Box, np.ndarray]:
    """Build a k-d tree and return its root and the vector indices in tree order.

    Nodes over `max_leaf_size` are split near the median of the highest-variance splittable axis.
    With `tight`, each node has a minimal bounding box. Otherwise the boxes cover the whole space,
    which is required when the vectors are only a sample.
    """
    order = np.arange(len(vectors))

    def build(start: int, stop: int, bounds: np.ndarray) -> _Box:
        indices, size = order[start:stop], stop - start
        if tight:
            bounds = np.array(
                [vectors[indices].min(axis=0), vectors[indices].max(axis=0)]
            )
        for axis in (
            np.argsort(-vectors[indices].std(axis=0)) if size > max_leaf_size else ()
        ):
            indices[:] = indices[np.argsort(vectors[indices, axis], kind="stable")]
            values = vectors[indices, axis]
            splits = np.flatnonzero(values[1:] > values[:-1]) + 1
            splits = splits[
                (splits >= min_leaf_size) & (splits <= size - min_leaf_size)
            ]
            if len(splits):
                mid = int(splits[np.abs(splits - size / 2).argmin()])
                lower, upper = bounds.copy(), bounds.copy()
                threshold = min(
                    values[mid - 1 : mid + 1].mean(), np.nextafter(values[mid], -np.inf)
                )
                lower[1, axis] = upper[0, axis] = threshold
                children = build(start, start + mid, lower), build(
                    start + mid, stop, upper
                )
                return _Box(start, stop, bounds, axis, threshold, children)
        return _Box(start, stop, bounds)

    infinite_bounds = np.repeat([[-np.inf], [np.inf]], vectors.shape[1], axis=1)
    return build(0, len(vectors), infinite_bounds), order


def _partition_into_cells(points: DataFrame, k: int) -> _Box:
    spark, count = points.sparkSession, points.count()
    num_cells = max(
        math.ceil(count / max_group_rows(spark)), spark.sparkContext.defaultParallelism
    )
    sample_size = min(num_cells, _MAX_CELLS) * _SAMPLE_PER_CELL
    sample = (
        points.sample(min(1.0, sample_size / max(count, 1)), seed=0)
        .select("vector")
        .toArrow()
    )
    return _build_tree(_to_matrix(sample["vector"]), _SAMPLE_PER_CELL, k, tight=False)[
        0
    ]


def _search_cells(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Find each query's k nearest points within its `cell` and `radius`, salting hot cells."""
    spark = queries.sparkSession
    num_salts = ceil(F.count("*") / max_group_rows(spark))
    salt_counts = broadcast(queries.groupBy("cell").agg(num_salts.alias("ways")))
    query_salt = pmod(xxhash64("id"), "ways").alias("copy")
    point_salts = explode(sequence(lit(0), col("ways") - 1)).alias("copy")
    query_groups, point_groups = (
        side.repartition(shuffle_partitions(spark), "cell", "copy").groupBy(
            "cell", "copy"
        )
        for side in (
            queries.join(salt_counts, "cell").select(
                "cell", query_salt, "id", "vector", "radius"
            ),
            points.join(salt_counts, "cell").select(
                "cell", point_salts, "id", "vector"
            ),
        )
    )
    schema = "query long, point long, distance double"
    return query_groups.cogroup(point_groups).applyInArrow(
        partial(_search_cell, k), schema
    )


def _search_cell(k: int, asking: pa.Table, held: pa.Table) -> pa.Table:
    """Search one cell's points (`held`) for the nearest neighbours of its queries (`asking`).

    Searches each query's own leaf first, then the other leaves within its radius.
    """
    points = _to_matrix(held["vector"])
    # A salt bucket of a hot cell may contain no queries.
    queries = _to_matrix(asking["vector"]).reshape(-1, points.shape[1])
    tree, order = _build_tree(points, _POINTS_PER_LEAF, k, tight=True)
    # The last of a query's k slots always holds its current search radius.
    distances = np.repeat(asking["radius"].to_numpy()[:, None], k, axis=1)
    neighbours = np.full(distances.shape, -1)

    def search_leaf(leaf: _Box, query_indices: np.ndarray) -> None:
        point_indices = order[leaf.start : leaf.stop]
        for start in range(0, len(query_indices), _QUERIES_PER_BLOCK):
            block = query_indices[start : start + _QUERIES_PER_BLOCK]
            offsets = queries[block, None] - points[point_indices]
            block_dists = np.sqrt(np.einsum("qpd,qpd->qp", offsets, offsets))
            candidates = np.hstack(
                [np.broadcast_to(point_indices, block_dists.shape), neighbours[block]]
            )
            block_dists = np.hstack([block_dists, distances[block]])
            top_k = np.argpartition(block_dists, k - 1, axis=1)[:, :k]
            distances[block] = np.take_along_axis(block_dists, top_k, axis=1)
            neighbours[block] = np.take_along_axis(candidates, top_k, axis=1)

    leaf_ids = np.empty(len(queries), int)
    for leaf, in_leaf in tree.homes(queries):
        leaf_ids[in_leaf] = leaf.start
        search_leaf(leaf, in_leaf)
    for leaf, in_radius in tree.within(queries, distances[:, -1]):
        search_leaf(leaf, in_radius[leaf_ids[in_radius] != leaf.start])

    query, slot = np.nonzero(neighbours >= 0)
    ids = {
        "query": asking["id"].take(query),
        "point": held["id"].take(neighbours[query, slot]),
    }
    return pa.table({**ids, "distance": distances[query, slot]})


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pc.list_flatten(vectors).to_numpy()
    return flat.reshape(len(vectors), -1 if len(vectors) else 0)
