"""Approximate nearest neighbour search by Euclidean distance, using one HNSW graph per shard.

Vectors are hash-partitioned by id, so shards stay balanced however the vectors cluster. Each query
searches every shard's graph, and the per-shard top-k results are merged.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, lit, pmod, size

from ridgeline.llm import arrays
from ridgeline.llm.corpus import materialise
from ridgeline.llm.hnsw import Graph
from ridgeline.operators.ordered import top_n_per_key
from ridgeline.runtime.scratch import checkpoint, fresh_folder
from ridgeline.runtime.side_tables import SideTable, side_table

_QUERY_BATCH_SIZE = 256


def build_index(
    vectors_df: DataFrame,
    shard_rows: int = 16_384,
    n_links: int = 16,
    n_candidates: int = 64,
) -> DataFrame:
    """Index `vectors_df` (`vec_id`, `embedding`) as one row per shard, to search or store as a table.

    Every valid row is indexed. Rows with a null id are dropped, as are vectors that are null, zero
    or empty or have a null or non-finite component. Rows with the same id and dimension are
    deduplicated to the lexicographically smallest vector. Vectors of different dimensions go to
    different shards. Identical vectors share a node; `ids` lists each node's ids in ascending order,
    and `copies` holds their count per node. Other columns are ignored, and empty input produces an
    empty index.
    """
    if n_links < 2 or n_candidates < n_links:
        raise ValueError(
            "A node has at least two links, and at least as many candidates"
        )
    valid_df = _filter_valid_vectors(vectors_df)
    n_shards = max(math.ceil(valid_df.count() / shard_rows), 1)
    sharded_df = valid_df.withColumns(
        {"shard": pmod(F.hash("vec_id"), lit(n_shards)), "dimension": size("embedding")}
    )

    def index_shard(shard: pa.Table) -> pa.Table:
        return _build_shard_index(shard, n_links, n_candidates)

    schema = (
        f"dimension int, vectors {valid_df.schema['embedding'].dataType.simpleString()},"
        " layer_sizes array<int>, neighbours array<int>, copies array<int>, ids array<long>"
    )
    groups = sharded_df.repartitionById(n_shards, "shard").groupBy("shard", "dimension")
    return checkpoint(groups.applyInArrow(index_shard, schema))


def search_index(
    index_df: DataFrame, queries_df: DataFrame, count: int = 10, beam: int = 128
) -> DataFrame:
    """Return the `count` nearest vectors found per query: `query_id`, `rank`, `vec_id` and `score`.

    `queries_df` has `vec_id` and `embedding`, and is filtered by the rules of `build_index`. A query
    can match any vector of the same dimension except the one with its own id. The score is the
    distance in double precision, ranks start at 1, and ties go to the smaller id. A wider `beam`
    improves recall. The result is empty if there are no queries or no shards.

    The index is read once, in one job: each shard's task streams all queries through its graph.
    """
    unique_queries_df = (
        _filter_valid_vectors(queries_df)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    with side_table(unique_queries_df.hint("rebalance")) as query_table:
        search_partition = partial(
            _search_shards, query_table, count, max(beam, count + 1)
        )
        candidates_df = index_df.mapInArrow(
            search_partition, "query_id long, vec_id long, score double"
        )
        top_k_df = top_n_per_key(
            candidates_df, ["query_id"], ["score", "vec_id"], count
        )
        ranked_df = top_k_df.select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )
        return materialise(ranked_df, fresh_folder(index_df.sparkSession, "neighbours"))


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    df = vectors_df.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    if df.dtypes[1][1] != "array<float>":
        df = df.withColumn("embedding", col("embedding").cast("array<double>"))
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_non_zero = exists("embedding", lambda x: x != 0)
    return df.filter(col("vec_id").isNotNull() & is_finite & is_non_zero)


def _to_matrix(embeddings: pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(embeddings).to_numpy().reshape(-1, dimension)


def _build_shard_index(shard: pa.Table, n_links: int, n_candidates: int) -> pa.Table:
    dimension = shard["dimension"][0].as_py()
    vectors, vector_idx = np.unique(
        _to_matrix(shard["embedding"], dimension), axis=0, return_inverse=True
    )
    ids = shard["vec_id"].to_numpy()
    order = np.lexsort([vector_idx, ids])
    order = order[arrays.run_start_mask(ids[order])]
    ids, vector_idx = ids[order], vector_idx[order]

    # A hash of each node's smallest id determines its position, and therefore its layers.
    _, min_id_idx, node_idx = np.unique(
        vector_idx, return_index=True, return_inverse=True
    )
    order = np.argsort(arrays.splitmix64(ids[min_id_idx])[node_idx], kind="stable")
    first, last = arrays.runs(arrays.run_start_mask(node_idx[order]))
    vectors = vectors[vector_idx[order[first]]]
    graph = Graph.build(vectors.astype(np.float64), n_links, n_candidates)
    flat_arrays = {
        "vectors": vectors.ravel(),
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
        "copies": (last - first + 1).astype(np.int32),
        "ids": ids[order],
    }
    list_columns = {
        name: arrays.build_list_array(np.array([len(values)]), values)
        for name, values in flat_arrays.items()
    }
    return pa.table({"dimension": pa.array([dimension], pa.int32()), **list_columns})


def _search_shards(
    probes: SideTable, count: int, beam: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        dimension = shard["dimension"].as_py()
        vectors, layer_sizes, neighbours, id_counts, ids = (
            shard[name].values.to_numpy()
            for name in ("vectors", "layer_sizes", "neighbours", "copies", "ids")
        )
        graph = Graph(
            vectors.astype(np.float64).reshape(-1, dimension), layer_sizes, neighbours
        )
        id_offsets = arrays.run_offsets(id_counts)
        for query_batch in probes.batches(_QUERY_BATCH_SIZE):
            queries = query_batch.filter(
                pc.equal(pc.list_value_length(query_batch["embedding"]), dimension)
            )
            if not len(queries):
                continue
            query_vectors = _to_matrix(queries["embedding"], dimension).astype(
                np.float64
            )
            nodes, sq_distances = graph.search(query_vectors, beam)
            query_idx, result_idx = np.nonzero(np.isfinite(sq_distances))
            # Take one extra id per node, because one of them may be the query's own.
            n_ids = np.minimum(id_counts[nodes[query_idx, result_idx]], count + 1)
            vec_id = ids[arrays.ranges(id_offsets[nodes[query_idx, result_idx]], n_ids)]
            score = np.sqrt(sq_distances[query_idx, result_idx]).repeat(n_ids)
            yield _select_top_k(
                queries["vec_id"].to_numpy()[query_idx].repeat(n_ids),
                vec_id,
                score,
                count,
            )


def _select_top_k(
    query_id: np.ndarray, vec_id: np.ndarray, score: np.ndarray, count: int
) -> pa.RecordBatch:
    order = np.lexsort([vec_id, score, query_id])
    order = order[query_id[order] != vec_id[order]]
    first, last = arrays.runs(arrays.run_start_mask(query_id[order]))
    top_k_idx = order[arrays.ranges(first, np.minimum(last - first + 1, count))]
    return pa.record_batch(
        {"query_id": query_id, "vec_id": vec_id, "score": score}
    ).take(top_k_idx)
