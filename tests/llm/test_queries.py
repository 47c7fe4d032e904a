"""Test the queries on the sample tables against SQL, brute force or held-out labels."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from ridgeline.crosscheck import get_query_sql
from ridgeline.llm import queries
from ridgeline.llm.tokens import tokenizer_path
from tests.compare import assert_tables_equal
from tests.llm.corpora import plain_words
from tests.llm.test_neighbours import compute_recall


@pytest.fixture(scope="module")
def sample(sample_dir):
    return lambda name: pd.read_parquet(f"{sample_dir}/{name}.parquet")


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passages, queries.similar_documents, queries.url_verdicts],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(get_query_sql(query)).to_arrow_table()
    assert_tables_equal(query(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.toxicity_scores, "toxic", 1, 3),
        (queries.quality_scores, "quality", 2, 4),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample, sample_dir, tmp_path, query, label, fold, folds
):
    scores = query(spark, sample_dir).orderBy("doc_id").toPandas()
    in_fold = [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scores["doc_id"]
    ]
    assert scores["held_out"].tolist() == in_fold and len(scores) == len(
        sample("documents")
    )
    assert (scores["predicted"] == (scores["score"] >= 0.7)).all()
    labels = sample("labels").merge(scores)
    held_out = labels[labels["held_out"]]
    assert (held_out["predicted"] == held_out[label]).mean() >= 0.95

    labels.loc[labels["held_out"], label] = 1 - held_out[label]
    labels[["doc_id", label]].to_parquet(tmp_path / "labels.parquet")
    sample("documents")[["doc_id", "text"]].to_parquet(tmp_path / "documents.parquet")
    rerun_scores = query(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    assert rerun_scores["score"].tolist() == pytest.approx(
        scores["score"].tolist(), abs=1e-6
    )


def test_piece_checksums_match_reference_token_ids(spark, sample, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_BPE_FILE))
    token_ids = {
        row.doc_id: np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for row in sample("documents").itertuples()
    }
    pieces = queries.packed_pieces(spark, sample_dir).toPandas()
    for piece in pieces.itertuples():
        piece_token_ids = token_ids[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(piece_token_ids.tobytes())
    assert pieces["length"].sum() == sum(map(len, token_ids.values()))
    assert pieces["length"].sum() > 0.995 * 2048 * pieces["sequence_id"].nunique()


def test_license_labels_count_exact_phrase_matches(spark, tmp_path):
    texts = [
        "Licensed under CC BY-NC 4.0.\nAll rights\treserved; cc_by.",
        "Released under the MIT License. Reserved: all rights.",
        None,
    ]
    pd.DataFrame({"doc_id": [1, 2, 3], "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )
    assert queries.license_labels(spark, str(tmp_path)).orderBy("doc_id").collect() == [
        (1, 12, 3, 2, 10, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        (2, 8, 0, None, None, "", "mit", 1.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]


def test_nearest_neighbours_meet_recall_target(spark, sample, sample_dir):
    vectors = np.stack(sample("embeddings").sort_values("vec_id")["embedding"])
    neighbours = queries.nearest_vectors(spark, sample_dir).toPandas()
    assert set(neighbours["query_id"]) == set(range(0, len(vectors), 100))
    assert compute_recall(neighbours, vectors) >= 0.9


def test_flags_only_documents_containing_benchmark_items(spark, sample, sample_dir):
    benchmark_items = [
        f" {' '.join(plain_words(text))} " for text in sample("benchmark")["text"]
    ]
    expected_ids = {
        row.doc_id
        for row in sample("documents").itertuples()
        for text in [f" {' '.join(plain_words(row.text))} "]
        if any(item in text for item in benchmark_items)
    }
    actual = (
        queries.contaminated_documents(spark, sample_dir)
        .where("contaminated")
        .collect()
    )
    assert expected_ids and {row.doc_id for row in actual} == expected_ids
