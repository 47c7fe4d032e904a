"""Tests for approximate aggregations and sampling against exact results from DuckDB."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from ridgeline.plans import estimates, orientation
from tests.compare import select, to_sorted_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_input_values_within_one_percent_rank_error(
    spark, data_dir
):
    values = defaultdict(list)
    for material, *row in select(
        data_dir, "SELECT material, area, pitch, azimuth FROM archive_planes"
    ):
        for measure, value in zip(("area", "pitch", "azimuth"), row):
            if material is not None and value is not None:
                values[material, measure].append(value)

    estimated = to_sorted_tuples(estimates.approx_material_quartiles(spark, data_dir))
    assert [row[:2] for row in estimated] == sorted(values)
    for material, measure, count, *quartiles in estimated:
        sorted_values = sorted(values[material, measure])
        tolerance = 0.01 * count + 1
        assert count == len(sorted_values)
        assert quartiles == sorted(quartiles)
        for fraction, value in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = bisect_left(sorted_values, value) + 1
            max_rank = bisect_right(sorted_values, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= fraction * count <= max_rank + tolerance


def test_approx_distinct_installations_are_within_five_percent(spark, data_dir):
    exact_counts = select(
        data_dir,
        """
        SELECT material, period, count(*), count(DISTINCT installation_id)
        FROM archive_planes, unnest([strftime(received_at, '%Y-%m'), 'all']) AS periods (period)
        WHERE material IS NOT NULL AND installation_id IS NOT NULL
        GROUP BY ALL
        """,
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact_counts
    ]
    assert (
        to_sorted_tuples(estimates.approx_distinct_installations(spark, data_dir))
        == expected
    )


def test_sketch_stays_within_five_percent_at_high_cardinality(spark):
    planes_df = spark.range(600_000).select(
        lit("Shingle").alias("material"),
        (col("id") % 250_000).cast("string").alias("installation_id"),
        timestamp_seconds(col("id") * 10).alias("received_at"),
    )
    overall = (
        estimates.estimate_installations(planes_df).filter("period = 'all'").first()
    )
    assert (overall.planes, overall.installations) == (
        600_000,
        pytest.approx(250_000, rel=0.05),
    )


def test_review_sample_selects_up_to_twenty_eligible_planes_per_material(
    spark, strained, data_dir
):
    eligible = select(
        data_dir,
        """
        SELECT doc_key, building_no, plane_no, material, pitch, azimuth,
            count(*) OVER (PARTITION BY material)
        FROM archive_planes
        WHERE pitch NOT BETWEEN 30 AND 45 OR azimuth NOT BETWEEN 90 AND 270
        """,
    )
    sampled = to_sorted_tuples(orientation.review_sample(spark, data_dir))
    assert len(set(sampled)) == len(sampled)
    assert set(sampled) <= set(eligible)
    assert Counter(row[3] for row in sampled) == {
        row[3]: min(20, row[6]) for row in eligible
    }
    assert to_sorted_tuples(orientation.review_sample(strained, data_dir)) == sampled


def test_sampling_is_uniform_across_plane_positions(spark):
    row_id = col("id")
    planes_df = spark.range(10_000).withColumns(
        {
            "doc_key": floor(row_id / 10),
            "material": floor(row_id / 10),
            "building_no": lit(1),
            "plane_no": row_id % 10,
            "pitch": lit(0.0),
            "azimuth": lit(180.0),
        }
    )
    counts = Counter(
        row.plane_no
        for row in orientation.sample_corrected_planes(planes_df, 2).collect()
    )
    assert [counts[position] for position in range(10)] == pytest.approx(
        [200] * 10, abs=50
    )
