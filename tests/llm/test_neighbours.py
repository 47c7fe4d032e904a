"""Tests for approximate nearest neighbour search against brute-force exact search."""

import math

import numpy as np
import pytest

from ridgeline.llm.hnsw import Graph
from ridgeline.llm.neighbours import build_index, search_index
from ridgeline.runtime.filesystem import Location
from tests.llm.corpora import table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(results_pdf, vectors, k=10):
    """Return recall@k for the search results, also asserting that scores and ranks are correct."""
    hits = 0
    for query_id, rows in results_pdf.groupby("query_id"):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        rows = rows.sort_values(["score", "vec_id"])
        assert rows["rank"].tolist() == list(range(1, k + 1))
        assert rows["score"].tolist() == pytest.approx(
            distances[rows["vec_id"]], abs=1e-12
        )
        hits += len(set(rows["vec_id"]) & set(np.argsort(distances, kind="stable")[:k]))
    return hits / len(results_pdf)


def test_hnsw_layers_are_node_prefixes_and_edges_stay_within_layer():
    graph = Graph.build(
        np.random.default_rng(0).normal(size=(300, 8)), links=4, candidates=16
    )
    assert graph.layer_sizes.tolist() == [300, 75, 19, 5, 2]
    adjacency = graph.neighbours.reshape(-1, 8)
    for layer in np.split(adjacency, np.cumsum(graph.layer_sizes)[:-1]):
        assert layer.max() < len(layer) and (layer.max(1) >= 0).all()
        assert (layer != np.arange(len(layer))[:, None]).all()


def test_recall_across_shards_and_blocks_with_duplicates_and_dense_cluster(
    strained, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(9000, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + vectors[1::6] / 1000
    vectors_df = table(strained, enumerate(vectors), VECTORS_SCHEMA)
    build_index(vectors_df, shard_rows=3000).write.parquet(str(tmp_path / "index"))
    index_df = strained.read.parquet(str(tmp_path / "index"))
    assert index_df.selectExpr("count(*)", "sum(size(ids))").first() == (3, 9000)

    def count_shard_reads(batches):
        for batch in batches:
            shards_read.add(len(batch))
            yield batch

    shards_read = strained.sparkContext.accumulator(0)
    monkeypatch.delattr(Location, "read_bytes")
    monkeypatch.setattr(type(vectors_df), "toArrow", None)
    instrumented_df = index_df.mapInArrow(count_shard_reads, index_df.schema)
    results_pdf = search_index(
        instrumented_df, vectors_df.where("vec_id % 25 = 0")
    ).toPandas()
    assert (results_pdf["query_id"].nunique(), shards_read.value) == (360, 3)
    assert compute_recall(results_pdf, vectors) >= 0.97


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [math.nan, 1], [math.inf, 1]]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (1, [5, 5]),
        (4, [1, 2]),
        (3, [1, -2]),
        (2, [1, 0]),
    ]
    rows += [
        (5, [1, 0, 0]),
        (6, [3e38, 0]),
        (None, [1, 0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    queries_df = vectors_df.where("vec_id NOT IN (2, 3, 4, 6)")
    actual = search_index(build_index(vectors_df), queries_df).orderBy("rank").collect()
    assert actual == [
        (1, 1, 2, 0),
        (1, 2, 3, 2),
        (1, 3, 4, 2),
        (1, 4, 6, pytest.approx(3e38)),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1])], VECTORS_SCHEMA)
    assert search_index(build_index(empty_df), single_row_df).count() == 0
    assert search_index(build_index(single_row_df), empty_df).count() == 0
