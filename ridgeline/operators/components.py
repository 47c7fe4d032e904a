"""Connected components for distributed edge lists and for small graphs within a single row."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ridgeline.operators.joins import lookup_join
from ridgeline.runtime.scratch import checkpoint

# Each edge adds at most two nodes, and each (node, label) row takes 24 bytes.
_LABEL_BYTES_PER_EDGE = 48


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return the `component` of each non-isolated `node`; `raw_edges` has long columns `a` and `b`.

    A component is identified by one of its nodes. Each iteration contracts every node into a nearby
    node chosen by a reseeded hash. This shrinks the graph by a constant factor regardless of its
    shape, so even a long chain needs a logarithmic number of iterations (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    edges = checkpoint(_normalize_edges(raw_edges))
    history = []
    while count := edges.count():
        size = count * _LABEL_BYTES_PER_EDGE
        labels = checkpoint(_propagate_labels(edges, size, seed=len(history)))
        history.append((labels, size))
        edges = checkpoint(
            _normalize_edges(
                _relabel(_relabel(edges, "a", labels, size), "b", labels, size)
            )
        )
    if not history:
        return edges.toDF("node", "component")
    final_labels, size = history.pop()
    for labels, labels_size in reversed(history):
        final_labels = checkpoint(_relabel(labels, "label", final_labels, size))
        size = labels_size
    return final_labels.select("node", col("label").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _propagate_labels(edges: DataFrame, size: int, seed: int) -> DataFrame:
    """Follow each node's lowest-hash neighbour for two hops and use the lower-hash hop as label.

    Using two hops lets a hub and all its leaves converge on one label in a single iteration.
    """

    def priority(column: str) -> Column:
        return xxhash64(lit(seed), column)

    symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    one_hop = symmetric_edges.groupBy("node").agg(
        min_by("neighbour", priority("neighbour")).alias("label")
    )
    two_hop = _relabel(one_hop.withColumn("next", col("label")), "next", one_hop, size)
    label = when(priority("next") < priority("label"), col("next")).otherwise(
        col("label")
    )
    return two_hop.select("node", label.alias("label"))


def _relabel(rows: DataFrame, node_col: str, labels: DataFrame, size: int) -> DataFrame:
    """Replace the nodes in `node_col` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(node_col), col("label").alias("_label"))
    joined = lookup_join(rows, lookup, [node_col], lookup_bytes=size)
    return joined.withColumn(node_col, coalesce("_label", node_col)).drop("_label")


def member_components(tokens: Column) -> Column:
    """Find connected components within an array, linking elements that share a token.

    `tokens` holds one array of numeric structs per element and must contain no nulls. The result
    has one struct per element: the 1-based position of its component's `first` element, and the
    component's `size`. Each graph is contained in one row, so no shuffle is needed.
    """
    return arrow_udf(_label_members, "array<struct<first: int, size: bigint>>")(tokens)


def _label_members(rows: pa.Array) -> pa.Array:
    token_lists = rows.flatten()
    offsets = np.concatenate([[0], np.cumsum(rows.value_lengths().to_numpy())])
    row_ids = np.repeat(np.arange(len(rows)), np.diff(offsets))
    element_ids = np.repeat(
        np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
    )

    # Sorting makes equal tokens within a row adjacent, so linking adjacent pairs connects them all.
    keys = [
        row_ids[element_ids],
        *(field.to_numpy() for field in token_lists.flatten().flatten()),
    ]
    order = np.lexsort(keys)
    same_token = np.logical_and.reduce(
        [key[order[1:]] == key[order[:-1]] for key in keys]
    )
    a = element_ids[order[1:][same_token]]
    b = element_ids[order[:-1][same_token]]

    label = np.arange(len(token_lists))
    while (label[a] != label[b]).any():
        np.minimum.at(
            label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
        )
        while (label[label] != label).any():
            label = label[label]

    first = (label - offsets[row_ids] + 1).astype(np.int32)
    components = pa.StructArray.from_arrays(
        [first, np.bincount(label)[label]], ["first", "size"]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), components)
