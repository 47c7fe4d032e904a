"""ML models, evaluated on held-out documents or against brute-force results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, floor, lit, sqrt

from ridgeline.ml import anomalies, clusters, imputation, learning, similarity
from ridgeline.sources.tables import archive
from tests.compare import select, to_sorted_tuples
from tests.documents import building, document, plane, write_tables


def learned(spark, job, data_dir, output_dir, target):
    """Run a training job and return its labelled train rows, labelled test rows and metrics."""
    result = job(archive(spark, data_dir), str(output_dir))
    predictions = result.predictions.toPandas()
    assert predictions[f"predicted_{target}"].notna().all()
    assert (predictions["held_out"] == (predictions["doc_key"] % 5 == 0)).all()
    labelled = predictions[predictions[target].notna()]
    return (
        labelled[~labelled["held_out"]],
        labelled[labelled["held_out"]],
        result.evaluation.first(),
    )


def test_material_model_beats_majority_class_baseline(spark, sample_dir, tmp_path):
    train, test, metrics = learned(
        spark, imputation.learn_materials, sample_dir, tmp_path, "material"
    )
    accuracy = (test["predicted_material"] == test["material"]).mean()
    baseline = (test["material"] == train["material"].mode()[0]).mean()
    assert tuple(metrics) == pytest.approx((len(test), accuracy, baseline))
    assert accuracy >= baseline + 0.1


def test_classifier_predicts_rarest_of_many_labels(spark):
    class_id = floor(sqrt(col("id") + 16))
    df = spark.range(45**2 - 16).select(
        "id",
        lit(False).alias("held_out"),
        concat(lit("kind "), class_id).alias("material"),
        learning.feature_vector([class_id]),
    )
    classified_df = learning.classify(df, "material")
    pairs = to_sorted_tuples(
        classified_df.select("material", "predicted_material").distinct()
    )
    assert len(pairs) == 41 and all(label == predicted for label, predicted in pairs)


def test_pitch_model_beats_median_baseline(spark, sample_dir, tmp_path):
    train, test, metrics = learned(
        spark, imputation.learn_pitches, sample_dir, tmp_path, "pitch"
    )
    mae = (test["predicted_pitch"] - test["pitch"]).abs().mean()
    baseline = (train["pitch"].median() - test["pitch"]).abs().mean()
    assert tuple(metrics) == pytest.approx((len(test), mae, baseline), rel=0.01)
    assert mae <= 0.8 * baseline


def test_obstruction_feature_model_beats_per_shape_baseline(
    spark, sample_dir, tmp_path
):
    job = imputation.learn_obstruction_features
    train, test, metrics = learned(spark, job, sample_dir, tmp_path, "feature")
    mode_by_shape = (
        train.fillna("")
        .groupby("shape")["feature"]
        .agg(lambda labels: labels.mode().max())
    )
    accuracy = (test["predicted_feature"] == test["feature"]).mean()
    baseline = (test["shape"].fillna("").map(mode_by_shape) == test["feature"]).mean()
    assert tuple(metrics) == pytest.approx((len(test), accuracy, baseline))
    assert accuracy >= baseline + 0.1


@pytest.mark.parametrize(
    ("query", "columns", "view"),
    [
        (
            imputation.predict_roof_material,
            "building_no, plane_no, held_out, material",
            "planes",
        ),
        (imputation.predict_pitch, "building_no, plane_no, held_out, pitch", "planes"),
        (
            imputation.predict_obstruction_feature,
            "obstruction_no, held_out, feature",
            "obstructions",
        ),
    ],
)
def test_every_row_gets_valid_prediction(spark, awkward_dir, query, columns, view):
    subquery = f"(SELECT *, doc_key % 5 = 0 AS held_out FROM archive_{view})"
    expected = select(awkward_dir, f"SELECT doc_key, {columns} FROM {subquery}")
    rows = to_sorted_tuples(query(spark, awkward_dir))
    assert [row[:-1] for row in rows] == expected
    predictions = {row[-1] for row in rows}
    if query is imputation.predict_pitch:
        assert 0 <= min(predictions) <= max(predictions) <= 90
    else:
        assert predictions <= {
            label for *_, held_out, label in expected if label and not held_out
        }


def test_held_out_rows_are_excluded_from_training(spark, tmp_path):
    data_dir = write_tables(tmp_path, [document(doc_key=5)])
    assert (
        imputation.predict_roof_material(spark, data_dir).first().predicted_material
        is None
    )
    assert imputation.predict_pitch(spark, data_dir).first().predicted_pitch is None


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_roof_type_clusters_are_compact_and_converged(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    result = clusters.cluster_sites(archive(spark, data_dir), str(tmp_path))
    sites = np.array(to_sorted_tuples(result.sites))
    expected = select(
        data_dir,
        """
        SELECT doc_key, ln(count(*)), ln(sum(area) FILTER (area > 0)) AS size, avg(pitch) AS slope,
            ln(1 + (SELECT count(*) FROM archive_obstructions AS o WHERE o.doc_key = p.doc_key))
        FROM archive_planes AS p GROUP BY doc_key HAVING size IS NOT NULL AND slope IS NOT NULL
        """,
    )
    np.testing.assert_allclose(sites[:, :5], expected, atol=1e-9)

    features = sites[:, 1:5]
    labels = sites[:, 5].astype(int)
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    means = np.array([scaled[labels == n].mean(axis=0) for n in range(6)])
    assert ((scaled - means[labels]) ** 2).sum() <= 0.55 * (scaled**2).sum()
    assert (
        np.linalg.norm(scaled[:, None] - means, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    centers = [
        (n, (labels == n).sum(), *features[labels == n].mean(axis=0)) for n in range(6)
    ]
    np.testing.assert_allclose(to_sorted_tuples(result.clusters), centers, atol=1e-9)


@pytest.mark.parametrize("kinds", [1, 2])
def test_clustering_handles_fewer_distinct_sites_than_clusters(spark, tmp_path, kinds):
    documents = [document(building(*[plane()] * (n + 1))) for n in range(kinds)] * 8
    sites = clusters.roof_type_clusters(
        spark, write_tables(tmp_path, documents)
    ).collect()
    assert (
        list(Counter((site.log_planes, site.cluster_no) for site in sites).values())
        == [8] * kinds
    )
    assert {site.cluster_no for site in sites} == set(range(kinds))


def test_injected_anomalies_rank_first_with_reasons(spark, tmp_path):
    def make_site(plane_count=2, **fields):
        return document(building(*[plane(**{"area": "122", **fields})] * plane_count))

    normal_sites = [
        make_site(2 + n % 4, pitchAngle=str(30 + n % 11)) for n in range(100)
    ]
    outliers = [
        make_site(plane_count=400),
        make_site(pitchAngle="135"),
        make_site(azimuthAngle="SW"),
    ]
    data_dir = write_tables(tmp_path, [*outliers, *normal_sites])
    ranked = to_sorted_tuples(anomalies.score_unusual_models(spark, data_dir))
    assert [row[0] for row in ranked] == list(range(1, 104))
    assert [row[2] for row in ranked] == sorted(
        (row[2] for row in ranked), reverse=True
    )
    reasons = {doc_key: reason for _, doc_key, _, reason in ranked[:3]}
    assert reasons == {1: "planes", 2: "steepest_pitch", 3: "missing_measures"}


def test_every_document_gets_finite_anomaly_score(strained, awkward_dir):
    ranked = to_sorted_tuples(anomalies.score_unusual_models(strained, awkward_dir))
    doc_keys = select(awkward_dir, "SELECT doc_key FROM archive_documents")
    assert sorted((row[1],) for row in ranked) == doc_keys
    assert [row[0] for row in ranked] == list(range(1, len(doc_keys) + 1))
    assert all(math.isfinite(row[2]) for row in ranked)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_similar_roofs_match_brute_force_nearest_neighbours(spark, request, data):
    data_dir = request.getfixturevalue(data)

    def build_azimuth_profiles(view):
        profiles = {}
        sql = f"SELECT doc_key, area, azimuth FROM {view} WHERE area > 0 AND azimuth IS NOT NULL"
        for key, area, azimuth in select(data_dir, sql):
            profiles.setdefault(key, np.zeros(8))[
                int((azimuth - 22.5) % 360 // 45)
            ] += area
        return profiles

    archived = build_azimuth_profiles("archive_planes")
    delivered = build_azimuth_profiles("feed_planes")
    matrix = np.array(list(archived.values()))
    rows = to_sorted_tuples(similarity.similar_roofs(spark, data_dir))
    assert sorted(row[::2] for row in rows) == [
        (key, n) for key in sorted(delivered) for n in range(1, 6)
    ]
    assert len({row[:2] for row in rows}) == len(rows)
    for delivery_id, doc_key, rank, distance in rows:
        sorted_distances = np.sort(
            np.linalg.norm(matrix - delivered[delivery_id], axis=1)
        )
        pair_distance = np.linalg.norm(archived[doc_key] - delivered[delivery_id])
        assert (distance, distance) == pytest.approx(
            (sorted_distances[rank - 1], pair_distance), abs=1e-6
        )
