"""Test edge tables, profiles and checks on small synthetic inputs with hand-computed results."""

from datetime import timedelta

import pytest

from tests.documents import (
    NOON,
    building,
    document,
    plane,
    polygon,
    ring,
    make_square_ring,
    make_example_document,
)
from tests.test_worked_examples import UNSUPPORTED_DOCUMENT, edges, site

LATER = NOON + timedelta(days=1)


def make_malformed_ring():
    """Build a ring with a duplicate edge, an edge with a sentinel ID and no y, and a null edge."""
    duplicate_edge = {"id": "e", "start": {"x": 1.0, "y": 2.0}}
    return {
        "edges": [
            duplicate_edge,
            duplicate_edge,
            {"id": "None", "start": {"x": 3.0}},
            None,
        ]
    }


MALFORMED_RING_ROWS = [("None", 3, None), ("e", 1, 2), ("e", 1, 2), (None, None, None)]


def make_plane_with_decoys(**fields):
    """Build two documents in which only plane "a" of the supported version should yield edges."""
    planes = [plane(plane_id, **fields) for plane_id in ("a", None, "", "none")]
    return site(*planes, plane("bare", polygon=None), None), site(*planes, version="V2")


def test_exterior_edges_preserve_duplicates_and_null_sentinels(result):
    archive = make_plane_with_decoys(
        polygon=polygon(make_malformed_ring(), edges("hole"))
    )
    assert result("plane_exterior_edges", *archive) == [
        (1, "a", *row) for row in MALFORMED_RING_ROWS
    ]


def test_interior_edges_include_ring_winding_direction(result):
    interior_rings = (
        {"windingDirection": "none", **make_malformed_ring()},
        edges(),
        None,
        edges("last"),
    )
    rows = result(
        "plane_interior_edges",
        *make_plane_with_decoys(polygon=polygon(make_square_ring(), *interior_rings))
    )
    assert rows[:-1] == [(1, "a", "none", *row) for row in MALFORMED_RING_ROWS]
    assert rows[-1] == (1, "a", None, "last", None, None)


def test_penetration_edges_preserve_raw_ids(result):
    penetrations = [
        {"id": "None", "obstructionId": "", "ring": make_malformed_ring()},
        {"id": "edgeless"},
        None,
    ]
    rows = result(
        "penetration_edges", *make_plane_with_decoys(penetrations=penetrations)
    )
    starts = [(1, 2), (1, 2), (3, None), (None, None)]
    assert rows == [(1, "a", "None", "", *start) for start in starts]


def test_obstruction_edges_skip_only_obstructions_without_edges_or_id(result):
    obstructions = [
        {"id": "circle"},
        {"id": "None", "ring": make_square_ring()},
        {"id": "o", "ring": make_malformed_ring()},
    ]
    archive = document(obstructions=obstructions), document(
        obstructions=obstructions, version=None
    )
    assert result("obstruction_edges", *archive) == [
        (1, "o", *row) for row in MALFORMED_RING_ROWS
    ]


def test_building_interior_ring_keeps_position_after_empty_ring(result):
    interior_ring = {"windingDirection": "None", **ring((1, 2), (3, 4))}
    plane_with_hole = plane(polygon=polygon(make_square_ring(), make_square_ring()))
    second_building = building(
        plane_with_hole, polygon=polygon(make_square_ring(), edges(), interior_ring)
    )
    assert result(
        "building_interior_edges", document(None, second_building, id="none")
    ) == [
        (1, 2, 2, 1, "none", "i1", "None", "e1", 1, 2),
        (1, 2, 2, 2, "none", "i1", "None", "e2", 3, 4),
    ]


def test_union_ring_edges_fills_missing_columns_with_null(result):
    interior_ring = {"windingDirection": "Clockwise", **ring((5, 6))}
    archive = make_plane_with_decoys(polygon=polygon(ring((1, 2)), interior_ring))
    assert result("union_ring_edges", *archive) == [
        (1, "a", "e1", 1, 2, None, None, None, None),
        (1, "a", None, None, None, "Clockwise", "e1", 5, 6),
    ]


def test_union_batches_matches_columns_by_name_and_keeps_duplicates(result):
    archive_doc = site(
        plane("old", area="big", coordinateSystem={"origin": {"x": 7.0, "y": 8.0}})
    )
    feed_doc = site(plane("none", solarAccess=" 0.5 ", pitchAngle="1e1"), delivery_id=9)
    assert result(
        "union_batches",
        archive_doc,
        UNSUPPORTED_DOCUMENT,
        feed=[feed_doc, feed_doc, UNSUPPORTED_DOCUMENT],
    ) == [
        ("archive", 1, 1, 1, "old", "Shingle", None, 35, 180, 7, 8, None),
        *[("feed", 9, 1, 1, None, "Shingle", 100, 10, 180, None, None, 0.5)] * 2,
    ]


def test_distinct_versions_groups_by_exact_value(result):
    installation_docs = [
        document(installationId=installation_id)
        for installation_id in ("a", "a", "A", "None")
    ]
    unsupported_docs = [
        document(version=version, installationId=None) for version in ("v2 ", "", None)
    ]
    assert result(
        "distinct_versions",
        *installation_docs,
        document(received_at=LATER),
        *unsupported_docs
    ) == [
        ("", False, 1, 0, NOON, NOON),
        ("v2", True, 5, 3, NOON, LATER),
        ("v2 ", False, 1, 0, NOON, NOON),
        (None, False, 1, 0, NOON, NOON),
    ]


def test_one_missing_value_makes_a_field_incomplete(result):
    incomplete_doc = site(
        plane(), plane("", pitchAngle="steep"), plane(roofMaterialType="NONE")
    )
    assert result(
        "all_not_null", site(plane()), incomplete_doc, site(), UNSUPPORTED_DOCUMENT
    ) == [
        (1, True, True, True, True, True),
        (2, False, True, True, False, True),
    ]


def test_table_shapes_count_duplicates_and_skip_unsupported_versions(result):
    assert result(
        "table_shapes",
        make_example_document(),
        make_example_document(),
        UNSUPPORTED_DOCUMENT,
    ) == [
        ("buildingPolygon", 2 * 4, 5),
        ("mountingPlanes", 2 * ((4 + 3) * 2 + 3), 29),
        ("obstructions", 2 * (4 + 1), 14),
    ]


def test_missing_value_profile_assigns_each_value_to_one_category(result):
    values = [None, "", "None", " None", "NaN", "12,5", " 3e1 "]
    planes = [plane(area=value, roofMaterialType=value) for value in values]
    assert result("missing_value_profile", site(*planes, version=None)) == [
        (None, "area", 7, 1, 2, 3, 1),
        (None, "azimuth", 7, 0, 0, 0, 7),
        (None, "material", 7, 1, 2, 0, 4),
        (None, "pitch", 7, 0, 0, 0, 7),
        (None, "plane_id", 7, 0, 0, 0, 7),
        (None, "total_roof_area", 1, 0, 0, 0, 1),
    ]


def test_unparseable_values_are_counted_by_occurrence_and_document(result):
    invalid_plane = plane(pitchAngle="6/12")
    valid_plane = plane(area="+4", azimuthAngle="none")
    archive = [
        site(invalid_plane, version="v4"),
        site(invalid_plane, invalid_plane, valid_plane),
    ]
    archive.append(
        document(
            building(invalid_plane, totalRoofArea="NaN"),
            obstructions=[{"radius": "1 0"}],
        )
    )
    assert result("unreadable_measures", *archive) == [
        ("pitch", "6/12", 3, 2, 2),
        ("radius", "1 0", 1, 1, 3),
        ("total_roof_area", "NaN", 1, 1, 3),
    ]


def test_null_and_empty_arrays_are_counted_separately(result):
    plane_with_null_penetration = plane(
        polygon={"exteriorRing": make_square_ring()}, penetrations=[None]
    )
    assert result(
        "complete_lists_per_document",
        site(plane(), plane_with_null_penetration),
        site(),
    ) == [
        (1, "exterior_edges", 0, 0, 2, True, True),
        (1, "interior_rings", 1, 1, 0, False, False),
        (1, "penetrations", 0, 1, 1, True, False),
    ]


def test_exactly_one_building_must_be_primary(result):
    def make_document_with_primary_flags(*flags):
        return document(*(building(isPrimaryBuilding=flag) for flag in flags))

    archive = (
        make_document_with_primary_flags(True, None),
        make_document_with_primary_flags(False, None),
        make_document_with_primary_flags(True, True),
    )
    assert result("primary_building_check", *archive, document(siteModel=None)) == [
        (2, 2, 0, 1, "no_primary"),
        (3, 2, 2, 0, "several_primary"),
        (4, 0, 0, 0, "no_buildings"),
    ]


def test_hole_winding_direction_is_computed_from_vertices(result):
    vertices = [(0, 0), (2, 0), (0, 2)]
    vertex_lists = [vertices, vertices[::-1], vertices[:2], [(0, 0), (1, 1), (2, 2)]]
    interior_rings = [
        {"windingDirection": "Clockwise", **ring(*ring_vertices)}
        for ring_vertices in vertex_lists
    ]
    interior_rings.append({"windingDirection": "None", **make_square_ring()})
    rows = result(
        "hole_winding_check",
        site(plane(polygon=polygon(make_square_ring(), *interior_rings))),
    )
    assert [row[3:] for row in rows] == [
        (1, "Clockwise", "CounterClockwise", False),
        (2, "Clockwise", "Clockwise", True),
        (3, "Clockwise", None, None),
        (4, "Clockwise", None, None),
        (5, None, "CounterClockwise", None),
    ]


def test_area_equal_to_iqr_bound_is_not_an_outlier(result):
    # Q1 is 10 and Q3 is 20, so the 1.5 * IQR outlier bounds are -5 and 35.
    areas = ["-6", "-5", "10", "12", "15", "18", "20", "35", "36", "huge"]
    plane_without_material = plane(area="9999", roofMaterialType="None")
    assert result(
        "area_outliers",
        site(*(plane(area=area) for area in areas), plane_without_material),
    ) == [
        (1, 1, 1, "Shingle", -6, 10, 20, "low"),
        (1, 1, 9, "Shingle", 36, 10, 20, "high"),
    ]


def test_frequent_installations_counts_planes_not_documents(result):
    plane_counts = [
        ("large", 395),
        ("just", 2),
        ("just", 2),
        ("small", 1),
        ("None", 50),
    ]
    archive = [
        site(*[plane(polygon=None)] * n, installationId=installation_id)
        for installation_id, n in plane_counts
    ]
    assert result("frequent_installations", *archive) == [
        ("just", 4, 400),
        ("large", 395, 400),
    ]


def test_angle_correction_is_distance_to_bound_without_wrapping(result):
    angles = [
        ("30", "270"),
        ("45", "359"),
        ("20", "-10"),
        ("65", "90"),
        ("flat", "180"),
    ]
    planes = [
        plane(pitchAngle=pitch, azimuthAngle=azimuth) for pitch, azimuth in angles
    ]
    assert result(
        "angle_correction_impact", site(*planes, plane(roofMaterialType=""))
    ) == [
        ("Shingle", "azimuth", 0, 1, 1, 3, 94.5, 100),
        ("Shingle", "pitch", 1, 1, 1, 2, 15, 20),
        (None, "azimuth", 0, 0, 0, 1, None, None),
        (None, "pitch", 0, 0, 0, 1, None, None),
    ]


def test_sectors_wrap_and_include_their_lower_bound(result):
    cases = [
        ("337.5", "34.9"),
        ("-10", "30"),
        ("382.5", "90"),
        ("180", "90.1"),
        ("south", "-1"),
    ]
    planes = [plane(azimuthAngle=azimuth, pitchAngle=pitch) for azimuth, pitch in cases]
    planes[-1]["area"] = None
    assert result("orientation_grid", site(*planes)) == [
        ("N", 30, 2, 200, pytest.approx(0.4)),
        ("NE", 90, 1, 100, pytest.approx(0.2)),
        ("S", None, 1, 100, pytest.approx(0.2)),
        (None, None, 1, None, pytest.approx(0.2)),
    ]


def test_obstruction_flag_requires_positive_radius(result):
    def make_document_with_radii(*radii):
        return document(
            obstructions=[{"shapeType": "Circle", "radius": r} for r in radii]
        )

    assert result(
        "obstruction_flag",
        make_document_with_radii("0", "0.1"),
        make_document_with_radii("-2", "wide"),
    ) == [
        (1, 1, 0, False, True),
        (1, 2, 0.1, True, True),
        (2, 1, -2, False, False),
        (2, 2, None, None, False),
    ]
