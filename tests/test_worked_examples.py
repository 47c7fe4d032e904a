"""Tests on small synthetic inputs with hand-computed results: ties, bounds, nulls, duplicate ids."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from tests.documents import (
    NOON,
    building,
    document,
    make_files_table,
    plane,
    polygon,
    ring,
    make_square_ring,
    make_example_document,
)

UNSUPPORTED_DOCUMENT = document(version="v4")


def site(*planes, **fields):
    return document(building(*planes), **fields)


def edges(*ids):
    return {"edges": [{"id": edge_id} for edge_id in ids]}


def make_vent(vent_id, *edge_ids, names=None):
    return {"id": vent_id, "obstructionId": names, "ring": edges(*edge_ids)}


def make_duplicate_plane_id_documents():
    """Build documents that reuse plane id "a" across buildings and documents; one plane has no id."""
    first = plane(
        "a",
        polygon=polygon(edges("out")),
        penetrations=[make_vent("v1", "x"), make_vent("v0")],
    )
    second = plane(
        "a", polygon=polygon(edges(), edges("in")), penetrations=[make_vent("v2", "y")]
    )
    null_id_plane = plane(
        "None", polygon=polygon(edges("lost")), penetrations=[make_vent("v3", "z")]
    )
    other_document = site(
        plane("a", polygon=None), plane("A", polygon=polygon(edges("other")))
    )
    return (
        document(building(first), building(second, null_id_plane)),
        other_document,
        UNSUPPORTED_DOCUMENT,
    )


def test_duplicate_plane_ids_join_to_all_matching_ring_edges(result):
    columns = "doc_key building_no plane_no plane_id exterior_id interior_id"
    assert result(
        "join_plane_rings", *make_duplicate_plane_id_documents(), columns=columns
    ) == [
        (1, 1, 1, "a", "out", None),
        (1, 1, 1, "a", None, "in"),
        (1, 2, 1, "a", "out", None),
        (1, 2, 1, "a", None, "in"),
        (1, 2, 2, None, None, None),
        (2, 1, 1, "a", None, None),
        (2, 1, 2, "A", "other", None),
    ]


def test_ring_edges_cross_join_penetration_edges_per_plane_id(result):
    columns = "doc_key building_no plane_no ring_edge_id penetration_id"
    assert result(
        "join_plane_penetrations", *make_duplicate_plane_id_documents(), columns=columns
    ) == [
        *(
            (1, b, 1, edge, v)
            for b in (1, 2)
            for edge in ("in", "out")
            for v in ("v1", "v2")
        ),
        (1, 2, 2, None, None),
        (2, 1, 1, None, None),
        (2, 1, 2, "other", None),
    ]


def test_duplicate_obstruction_ids_join_to_all_matching_edges(result):
    vents = [
        make_vent("o", "e1"),
        make_vent("", "lost"),
        make_vent("o", "e1", "None"),
        make_vent("p"),
    ]
    example = document(obstructions=vents)
    actual = result("join_obstruction_edges", example, columns="obstruction_no edge_id")
    assert actual[:4] == [(1, "None"), (1, "e1"), (1, "e1"), (2, None)]
    assert actual[4:] == [(3, "None"), (3, "e1"), (3, "e1"), (4, None)]


def test_references_are_classified_as_linked_ambiguous_orphan_or_missing(result):
    penetrations = [
        make_vent(None, names=obstruction_id)
        for obstruction_id in ("one", "two", "ONE", "none")
    ]
    ids = ("one", "two", "two", "")
    obstructions = [
        {"id": obstruction_id, "featureName": "Flue", "radius": "3"}
        for obstruction_id in ids
    ]
    example = site(plane(penetrations=penetrations), obstructions=obstructions)
    assert [row[3:] for row in result("penetration_obstruction_links", example)] == [
        (1, "one", 1, "linked", "Flue", 3),
        (2, "two", 2, "ambiguous", None, None),
        (3, "ONE", 0, "orphan", None, None),
        (4, None, 0, "no_reference", None, None),
    ]


def test_delivery_is_diffed_against_latest_archived_revision(result):
    old = [
        plane("same"),
        plane("gone"),
        plane("moved"),
        plane("moved", area="1"),
        plane(None),
    ]
    new = [
        plane("same", pitchAngle="35.0"),
        plane("moved", area="steep"),
        plane("new"),
        plane(""),
    ]
    delivery = site(*new, delivery_id=7)
    archive = (
        site(plane("tied")),
        site(*old),
        site(plane("undated"), dateCreated="soon"),
    )
    feed = [
        delivery,
        delivery,
        site(*new, id="unknown"),
        {**UNSUPPORTED_DOCUMENT, "delivery_id": 9},
    ]
    columns = "delivery_id plane_id doc_key change_type old_area new_area"
    assert result(
        "revision_diff", *archive, UNSUPPORTED_DOCUMENT, feed=feed, columns=columns
    ) == [
        (7, "gone", 2, "removed", 100, None),
        (7, "moved", 2, "changed", 100, None),
        (7, "new", 2, "added", None, 100),
    ]


def test_cube_distinguishes_null_material_from_subtotal(result):
    cube = result(
        "area_cube",
        site(
            plane(area="10"),
            plane(area="-4"),
            plane(roofMaterialType="None", area=None),
        ),
        site(plane(area="1"), version="v1"),
        UNSUPPORTED_DOCUMENT,
    )
    assert len(cube) == 3 + 3 + 2 + 2 + 2 + 2 + 1 + 1
    assert cube[-4:] == [
        (5, None, "Shingle", None, 3, 2, 7),
        (5, None, None, None, 1, 1, None),
        (6, None, None, True, 4, 2, 7),
        (7, None, None, None, 4, 2, 7),
    ]


def test_months_use_utc_and_previous_count_is_zero_after_gap(result):
    metal = plane(roofMaterialType="Metal")
    assert result(
        "monthly_material_share",
        site(plane(), plane(), plane(), metal, dateCreated="2024-02-01T00:30:00+01:00"),
        site(metal, plane(roofMaterialType=""), dateCreated="2024-02-01T00:00:00Z"),
        site(plane(), dateCreated="2024-03-05T00:00:00Z"),
        site(plane(), dateCreated="2024-03-05"),
    ) == [
        (date(2024, 1, 1), "Metal", 1, 0.25, 0, 1),
        (date(2024, 1, 1), "Shingle", 3, 0.75, 0, 3),
        (date(2024, 2, 1), "Metal", 1, 1, 1, 2),
        (date(2024, 3, 1), "Shingle", 1, 1, 0, 4),
    ]


def make_angled_sites():
    """Build two revisions of one installation with tied timestamps, and a zero-area installation."""
    latest_revision = site(
        plane(area="500", pitchAngle="45.01"),
        plane(area="20", pitchAngle="30", azimuthAngle="270"),
        plane(area="20", pitchAngle="45", azimuthAngle="90"),
        plane(area="-5"),
        plane(area="460", pitchAngle=None, azimuthAngle="89.9"),
    )
    zero_area_site = site(plane(area="0"), installationId="i2")
    return (
        site(plane()),
        latest_revision,
        zero_area_site,
        site(plane(), installationId="none"),
        UNSUPPORTED_DOCUMENT,
    )


def test_best_planes_rank_by_ranges_met_then_area_then_position(result):
    assert result("best_planes", *make_angled_sites()) == [
        ("i1", 1, 2, 1, 2, 2, 20),
        ("i1", 2, 2, 1, 3, 2, 20),
        ("i1", 3, 2, 1, 1, 1, 500),
    ]


def test_recommended_area_uses_inclusive_bounds_and_only_positive_areas(result):
    assert result("recommended_area_per_installation", *make_angled_sites()) == [
        ("i1", 2, 5, 3, 1000, 40, 0.04),
        ("i2", 3, 1, 1, 0, 0, None),
    ]


def test_null_violates_required_value_rules_but_not_range_rules(result):
    def make_obstruction(shape, feature, radius, x=0.0):
        center = {"x": x, "y": 0.0}
        return {
            "shapeType": shape,
            "featureName": feature,
            "radius": radius,
            "center": center,
        }

    cases = [
        make_obstruction("Ring", "Rectangle", "0"),
        make_obstruction("Ring", "Rectangle", "None", None),
        make_obstruction("Ring", "Rectangle", "12"),
        make_obstruction(None, "Rectangle", "0"),
        make_obstruction("Circle", "DWV-Plastic", "12"),
        make_obstruction("Circle", "DWV-Plastic", "12.5"),
        make_obstruction("Circle", None, None),
    ]
    assert [
        row[1:3]
        for row in result("obstruction_rule_check", document(obstructions=cases))
    ] == [
        (2, "rectangle_center"),
        (2, "rectangle_radius"),
        (3, "largest_radius"),
        (3, "rectangle_radius"),
        (4, "zero_radius"),
        (6, "radius_range"),
    ]


def test_duplicate_ids_are_detected_per_document_and_entity_type(result):
    example = document(
        building(
            plane("a", penetrations=[make_vent("a"), make_vent("v")]), plane("none")
        ),
        building(plane("a", penetrations=[make_vent("v")]), plane("A"), None),
        obstructions=[make_vent("a")],
    )
    assert result("repeated_ids", example, site(plane("A"))) == [
        (1, "penetration", "v", "repeated", 2),
        (1, "plane", "a", "repeated", 2),
        (1, "plane", None, "missing", 2),
    ]


def test_area_reconciliation_uses_inclusive_one_percent_tolerance(result):
    def make_building(total_area, *areas):
        return building(*(plane(area=area) for area in areas), totalRoofArea=total_area)

    example = document(
        make_building("200", "210", "-8"),
        make_building("200", "202.5"),
        make_building("-100", "-99"),
        make_building("200", "200", "big"),
        make_building("None", "1"),
        make_building("0"),
    )
    assert [row[1:] for row in result("roof_area_reconciliation", example)] == [
        (1, 200, 2, 0, 202, "match"),
        (2, 200, 1, 0, 202.5, "mismatch"),
        (3, -100, 1, 0, -99, "match"),
        (4, 200, 2, 1, 200, "unknown"),
        (5, None, 1, 0, 1, "unknown"),
        (6, 0, 0, 0, None, "unknown"),
    ]


def test_usable_area_subtracts_valid_rings_and_adjusts_for_pitch(result):
    polygon_with_holes = polygon(
        make_square_ring(), ring((0, 0), (0, 3), (4, 0)), ring((0, 0), (9, 9))
    )
    example = site(
        plane(
            pitchAngle="60",
            polygon=polygon_with_holes,
            penetrations=[{"ring": make_square_ring(5, 5, 2)}],
        ),
        plane(pitchAngle="0", penetrations=[{"ring": make_square_ring(size=11)}]),
        plane(pitchAngle="90"),
        plane(polygon=polygon(ring((0, 0), (1, 1)))),
    )
    assert [row[2:] for row in result("usable_plane_area", example)] == [
        (1, 40, 100, 6, 4, pytest.approx(180)),
        (2, 40, 100, 0, 121, 0),
        (3, 40, 100, 0, 0, None),
    ]


def test_duplicate_documents_match_on_raw_values_and_keep_earliest(result):
    early = {**UNSUPPORTED_DOCUMENT, "received_at": NOON - timedelta(days=1)}
    distinct_documents = [
        site(plane(area="100.0")),
        site(plane()),
        site(plane(penetrations=None)),
    ]
    actual = result(
        "duplicate_documents", UNSUPPORTED_DOCUMENT, early, early, *distinct_documents
    )
    assert actual == [(1, 2, 3), (2, 2, 3), (3, 2, 3)]


def test_site_groups_link_transitively_but_not_on_null_markers_or_across_id_types(
    result,
):
    links = [("a", "s"), ("b", "t"), ("b", "s"), ("", "t"), ("s", "None"), ("", "None")]
    sites = [
        document(
            installationId=installation_id,
            externalSiteModelSourceId=source_id,
            version="v4",
        )
        for installation_id, source_id in links
    ]
    connected_rows = [(doc_key, 1, 4, 2) for doc_key in (1, 2, 3, 4)]
    assert result("site_groups", *sites) == [
        *connected_rows,
        (5, 5, 1, 1),
        (6, 6, 1, 0),
    ]


def test_site_features_weight_by_area_and_break_ties_by_code_point(result):
    example = site(
        plane(
            area="30", pitchAngle="10", roofMaterialType="metal", penetrations=[None]
        ),
        plane(area="10", pitchAngle="50", roofMaterialType="Tile"),
        plane(area="60", pitchAngle=None, roofMaterialType=""),
        plane(area="-5", roofMaterialType="none"),
        obstructions=[{"radius": "0"}, {"radius": "0.1"}],
    )
    assert result(
        "site_features", example, document(siteModel=None), UNSUPPORTED_DOCUMENT
    ) == [
        (1, 1, 4, 1, 2, 100, 20, 33.75, "Tile", True),
        (2, 0, 0, 0, 0, 0, None, None, None, False),
    ]


def test_history_is_chronological_with_one_revision_per_timestamp(result):
    january, june = (datetime(2024, month, 1, tzinfo=timezone.utc) for month in (1, 6))
    assert result(
        "installation_history",
        site(plane(), dateCreated="2024-06-01T00:00:00Z"),
        site(plane()),
        site(plane(), plane(), plane(), dateCreated="2024-01-01T02:00:00+02:00"),
        site(plane(), dateCreated="2024-02-30T00:00:00Z"),
        UNSUPPORTED_DOCUMENT,
    ) == [
        ("i1", 1, 3, january, june, False, 3, None),
        ("i1", 2, 1, june, None, True, 1, -2),
    ]


def test_fanout_share_denominator_includes_documents_outside_top_100(result):
    single_row_sites = [site(plane(polygon=None))] * 183
    actual = result(
        "fanout_forecast", site(), *single_row_sites, make_example_document()
    )
    assert actual[0] == (1, 185, 2, 17, 14, 17 / 200)
    assert actual[1:] == [(rank, rank, 1, 1, 1, 1 / 200) for rank in range(2, 101)]


def test_schema_profile_counts_containers_members_and_nulls(result):
    later = NOON + timedelta(days=1)
    contents = {
        "a": {"version": "v1", "g": [[1, 2.5], {"a/b": None}]},
        "b": '{"version": "v1", "g": 1, "g": [[true]]}',
        "c": {"version": 3},
        "cut": "[]",
    }
    assert result(
        "json_schema_profile", files=make_files_table(contents, {"b": later})
    ) == [
        ("v1", "g", "array", 2, 2, NOON),
        ("v1", "g[]", "array", 2, 2, NOON),
        ("v1", "g[]", "object", 1, 1, NOON),
        ("v1", "g[].a/b", "null", 1, 1, NOON),
        ("v1", "g[][]", "boolean", 1, 1, later),
        ("v1", "g[][]", "number", 2, 1, NOON),
        ("v1", "version", "string", 2, 2, NOON),
        (None, "version", "number", 1, 1, NOON),
    ]


def test_plane_fields_flatten_objects_at_any_depth_and_report_array_lengths(result):
    deeply_nested = json.loads('{"in":' * 300 + "false" + "}" * 300)
    fields = {"Area": "12", "area": 12, "deep": deeply_nested, "gone": None, "nil": {}}
    fields |= {"tags": [{"a": 1}, 2], "note": "None"}
    contents = {"f": document(None, building("text", fields), version="v9")}
    actual = result("flatten_plane_fields", files=make_files_table(contents))
    assert {row[:3] for row in actual} == {("f", 2, 2)}
    assert [row[3:] for row in actual] == [
        ("Area", "string", "12", None),
        ("area", "number", None, 12),
        ("deep" + ".in" * 300, "boolean", "false", None),
        ("note", "string", "None", None),
        ("tags", "array", None, 2),
    ]
