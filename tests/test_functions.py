"""Tests for column expressions on hand-picked values. Malformed values are synthetic."""

import math
from datetime import date, datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit

from ridgeline.functions import geometry, lists
from ridgeline.functions.angles import RECOMMENDED_RANGES, pitch_band, sector_name
from ridgeline.functions.times import instant, utc_day, utc_month
from ridgeline.functions.values import clean_text, is_supported, is_unreadable, number
from tests.documents import ring, make_square_ring

EDGES_TYPE = pa.array([make_square_ring()["edges"]]).type


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression for each input value."""

    def evaluate_expression(expression, values, data_type=None):
        df = spark.createDataFrame(
            pa.table({"value": pa.array(list(values), data_type)})
        )
        return df.select(expression(col("value"))).toArrow()[0].to_pylist()

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    """Return a helper that checks a column expression against an {input: expected} mapping."""

    def assert_cases(expression, cases):
        assert dict(zip(cases, evaluate(expression, cases))) == cases

    return assert_cases


def test_null_markers_require_exact_case_sensitive_match(check):
    check(
        clean_text,
        {"": None, "None": None, "none": None, "NONE": "NONE", " None": " None"},
    )


def test_number_parses_signs_exponents_and_surrounding_spaces(check):
    check(
        number,
        {
            "30": 30,
            " 12.5 ": 12.5,
            "+4": 4,
            "-5": -5,
            "3.2e+01": 32,
            ".5": 0.5,
            "7.": 7,
        },
    )


def test_number_returns_null_for_invalid_input(check):
    texts = [
        "NaN",
        "Infinity",
        "1e999",
        "steep",
        "6/12",
        "12,5",
        "5d",
        "0x1p3",
        "7\n",
        "1 2",
        ".",
    ]
    check(number, dict.fromkeys([*texts, "", None]))


def test_null_markers_are_not_flagged_as_unparseable(check):
    check(
        is_unreadable,
        {"steep": True, "NONE": True, "None": False, "3": False, None: False},
    )


def test_supported_versions_require_exact_match(check):
    check(
        is_supported,
        {"v1": True, "v3": True, "v4": False, "V1": False, "v2 ": False, None: False},
    )


def test_angles_are_clamped_without_wraparound(check):
    check(
        RECOMMENDED_RANGES["pitch"].clamp,
        {None: None, 29.9: 30, 30: 30, 37.5: 37.5, 45: 45, 45.1: 45},
    )
    check(
        RECOMMENDED_RANGES["azimuth"].clamp,
        {-10.0: 90, 1: 90, 180: 180, 270: 270, 359: 270},
    )


def test_sector_lower_bound_is_inclusive(check):
    cases = {
        0: "N",
        22.49: "N",
        22.5: "NE",
        337.5: "N",
        -22.5: "N",
        -22.6: "NW",
        900: "S",
    }
    check(sector_name, {**cases, None: None})


def test_pitch_band_is_null_outside_valid_range(check):
    check(
        pitch_band, {0: 0, 4.99: 0, 5: 5, 90: 90, 90.1: None, -0.1: None, 1e300: None}
    )


def test_timestamp_parsing_requires_time_zone_and_valid_date(check):
    expected = datetime(2024, 3, 1, 4, 30, 0, 500_000, timezone.utc)
    valid = ["2024-03-01T04:30:00.5Z", "2024-02-29T23:30:00.500000-05:00"]
    invalid = [
        "2024-03-01T04:30:00",
        "2023-02-29T00:00:00Z",
        "2024-03-01T04:30:60Z",
        "2024-03-01T04:30:00Z\n",
        "0000-01-01T00:00:00Z",
        "1718000000",
    ]
    check(instant, dict.fromkeys(valid, expected) | dict.fromkeys(invalid))


def test_day_and_month_truncation_uses_utc(check):
    month_end = "2024-01-31T23:59:59Z"
    pre_epoch = "1969-12-31T23:59:59.5Z"
    check(
        lambda t: utc_day(instant(t)),
        {month_end: date(2024, 1, 31), pre_epoch: date(1969, 12, 31)},
    )
    check(
        lambda t: utc_month(instant(t)), {month_end: date(2024, 1, 1), "unknown": None}
    )


def test_null_arrays_are_treated_as_empty(evaluate):
    nested = [[[1], None, [], [None, 2]], [], None]
    assert evaluate(lists.concat_all, nested) == [[1, None, 2], [], []]
    assert evaluate(lists.length, nested) == [4, 0, 0]
    assert evaluate(lists.empty_to_null, nested) == [nested[0], None, None]


def test_value_counts_skip_nulls(evaluate):
    counts = evaluate(lists.value_counts, [["b", None, "a", "b", "b"], [None], None])
    assert counts == [[{"value": "a", "count": 1}, {"value": "b", "count": 3}], [], []]


def test_signed_area_depends_on_winding_order_not_start_vertex(evaluate):
    vertices = [(1e6, 4e6), (1e6 + 4, 4e6), (1e6 + 4, 4e6 + 3)]
    rings = [
        ring(*order)["edges"]
        for order in (vertices, vertices[1:] + vertices[:1], vertices[::-1])
    ]
    assert evaluate(geometry.signed_area, rings) == [6, 6, -6]
    assert evaluate(geometry.perimeter, rings) == [12, 12, 12]


def test_invalid_rings_have_null_area(evaluate):
    two_edges = ring((0, 0), (1, 0))["edges"]
    invalid_edges = [
        None,
        {"start": None},
        *({"start": {"x": 1, "y": y}} for y in (None, math.nan, math.inf)),
    ]
    rings = [None, [], two_edges, *([*two_edges, edge] for edge in invalid_edges)]
    assert evaluate(geometry.is_sound, rings, EDGES_TYPE) == [False] * len(rings)
    assert evaluate(geometry.enclosed_area, rings, EDGES_TYPE) == [None] * len(rings)


@pytest.mark.parametrize(
    ("x", "y", "covered"),
    [
        (1, 1, True),
        (1, 2, True),
        (3, 3, False),
        (2, 2, True),
        (4, 1, True),
        (4 + 5e-10, 1, True),
        (4 + 5e-9, 1, False),
        (-1, 2, False),
    ],
)
def test_concave_polygon_covers_interior_and_boundary_points(evaluate, x, y, covered):
    l_shape = ring((0, 0), (4, 0), (4, 2), (2, 2), (2, 2), (2, 4), (0, 4))["edges"]

    def find_labels(edges):
        strip_index = geometry.build_strip_index(
            array(geometry.prepare_region(edges, lit("L")))
        )
        return geometry.find_covering_labels(strip_index, lit(x), lit(y))

    assert evaluate(find_labels, [l_shape]) == [["L"] if covered else []]
