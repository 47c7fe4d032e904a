"""Test the quality model against dense linear algebra and on synthetic low-quality text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ridgeline.llm import quality
from ridgeline.llm.quality import (
    compute_document_statistics,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import make_docs_df, make_edge_case_rows, generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text.split()[0]} " * len(text.split()),
]


def example(doc_id):
    text = generate_text(doc_id, random.Random(doc_id).randint(20, 400)).replace(
        "7 ", ". "
    )
    return (text, 1) if doc_id % 2 else (TEXT_CORRUPTIONS[doc_id % 3](text), 0)


@pytest.fixture(scope="module")
def described(spark):
    rows = [(n, example(n)[0]) for n in range(400)]
    return compute_document_statistics(
        make_docs_df(spark, rows + make_edge_case_rows())
    ).cache()


@pytest.fixture(scope="module")
def model(spark, described):
    labels = [(n, example(n)[1]) for n in range(300)] + [
        (1, 0),
        (301, None),
        (None, 1),
        (-5, 1),
    ]
    return train_quality_model(described, table(spark, labels, LABELS_SCHEMA))


def test_statistics_match_hand_computed_values(spark):
    stats = (
        compute_document_statistics(make_docs_df(spark, [(1, "Go go go go, 42 $\n")]))
        .first()
        .statistics
    )
    char_counts = [
        stats[name] ** 2 * 18 for name in ("capitals", "digits", "stops", "symbols")
    ]
    assert char_counts == pytest.approx([1, 2, 1, 1])
    assert (stats.short_words, stats.echoed_words, stats.repeated_pairs) == (
        1,
        1 / 6,
        0,
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 2))
    feature_map = quality.FourierFeatureMap(
        np.zeros(2), np.ones(2), rng.normal(size=(2, 5000))
    )
    features = feature_map(pa.StructArray.from_arrays(list(points.T), ["a", "b"]))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_aggregated_normal_equations_match_dense_ridge_solution(described, model):
    rows = described.filter("doc_id BETWEEN 0 AND 299").orderBy("doc_id").toArrow()
    x = model.features(rows["statistics"].combine_chunks())
    y = np.arange(300) % 2
    x_augmented = np.vstack([x, np.sqrt(0.1) * np.eye(x.shape[1])])
    expected = np.linalg.lstsq(x_augmented, np.append(y, np.zeros(x.shape[1])))[0]
    assert model.weights == pytest.approx(expected, abs=1e-6)


def test_leave_one_out_scores_match_explicit_refits(described, model):
    rows = described.filter("doc_id BETWEEN 0 AND 39").orderBy("doc_id").toArrow()
    stats = rows["statistics"].combine_chunks()
    y = np.arange(40) % 2
    x = model.features(stats)

    def predict_held_out(index):
        x_train = np.delete(x, index, 0)
        dual = np.linalg.pinv(x_train @ x_train.T + 0.1 * np.eye(39)) @ np.delete(
            y, index
        )
        return x[index] @ x_train.T @ dual

    inverse = np.linalg.pinv(x.T @ x + 0.1 * np.eye(x.shape[1]), hermitian=True)
    batch = pa.record_batch({"statistics": stats, "label": y})
    (actual,) = quality._leave_one_out_scores(
        model.features, inverse @ x.T @ y, inverse, [batch]
    )
    expected = [1000 * predict_held_out(index) for index in range(40)]
    assert actual["step"].to_pylist() == pytest.approx(expected, abs=0.51)


@pytest.mark.parametrize("seed", range(10))
def test_isotonic_regression_matches_max_min_formula(seed):
    rng = np.random.default_rng(seed)
    weights = rng.integers(1, 9, 12)
    totals = rng.binomial(weights, np.linspace(0.2, 0.8, 12))
    expected = [
        max(
            min(totals[a:b].sum() / weights[a:b].sum() for b in range(n + 1, 13))
            for a in range(n + 1)
        )
        for n in range(12)
    ]
    assert quality.fit_isotonic_regression(totals, weights) == pytest.approx(expected)


def test_classifies_unseen_documents_and_scores_edge_cases(described, model):
    scores = score_quality(described, model).select("doc_id", "score").collect()
    assert len(scores) == 400 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    score_by_id = dict(scores)
    assert [int(score_by_id[n] >= 0.7) for n in range(300, 400)] == [
        n % 2 for n in range(300, 400)
    ]
    assert score_by_id[9001] == score_by_id[9002] == score_by_id[9003] == 0


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = compute_document_statistics(make_docs_df(spark, []))
    baseline_model = train_quality_model(empty_df, table(spark, [], LABELS_SCHEMA))
    assert score_quality(empty_df, baseline_model).count() == 0
    single_doc_df = compute_document_statistics(
        make_docs_df(spark, [(1, "some words")])
    )
    assert score_quality(single_doc_df, baseline_model).first().score == 0.5
