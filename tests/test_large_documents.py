"""Scalability tests for per-row operations on a synthetic site with thousands of nested records."""

import random

import pytest

from ridgeline.plans import consistency, measurements, merges
from ridgeline.plans.entities import archived, planes_with_fan_out
from tests.compare import to_sorted_tuples
from tests.documents import (
    building,
    document,
    plane,
    polygon,
    make_square_ring,
    write_tables,
)

GRID_SIZE = 70
CELLS = random.Random(0).sample(
    [(x, y) for x in range(GRID_SIZE) for y in range(GRID_SIZE)], GRID_SIZE * GRID_SIZE
)


@pytest.fixture(scope="module")
def tiled_roof(tmp_path_factory):
    """Write a site with a grid of square planes in random order, each with a vent at its center."""
    planes = [
        plane(
            f"p{n}",
            polygon=polygon(make_square_ring(x, y, 1)),
            penetrations=[{"obstructionId": f"o{n}"}],
        )
        for n, (x, y) in enumerate(CELLS, 1)
    ]
    vents = [
        {"id": f"o{n}", "radius": str(n), "center": {"x": x + 0.5, "y": y + 0.5}}
        for n, (x, y) in enumerate(CELLS, 1)
    ]
    corner_obstruction = {"center": {"x": 5.0, "y": 5.0}}
    site = document(building(*planes), obstructions=[*vents, corner_obstruction])
    return write_tables(tmp_path_factory.mktemp("tiled"), [site])


def test_obstructions_are_matched_to_covering_planes(spark, tiled_roof):
    matched_df = measurements.obstructions_on_planes(spark, tiled_roof)
    *vent_rows, corner_row = to_sorted_tuples(
        matched_df.select("obstruction_no", "covering_planes", "plane_no")
    )
    assert vent_rows == [(n, 1, n) for n in range(1, len(CELLS) + 1)]
    assert corner_row[1:] == (
        4,
        1 + min(CELLS.index((x, y)) for x in (4, 5) for y in (4, 5)),
    )


def test_penetrations_are_linked_to_referenced_obstructions(spark, tiled_roof):
    links_df = consistency.penetration_obstruction_links(spark, tiled_roof)
    assert to_sorted_tuples(links_df.select("plane_no", "radius")) == [
        (n, n) for n in range(1, len(CELLS) + 1)
    ]


def test_adjacent_planes_form_one_section(spark, tiled_roof):
    sections_df = measurements.roof_sections(spark, tiled_roof).select(
        "section_no", "section_planes"
    )
    assert to_sorted_tuples(sections_df) == [(1, len(CELLS))] * len(CELLS)


def test_ring_join_returns_four_edges_per_plane(spark, tiled_roof):
    assert merges.join_plane_rings(spark, tiled_roof).count() == 4 * len(CELLS)


def test_plane_explode_does_not_duplicate_building_struct(spark, tiled_roof):
    planes_df = planes_with_fan_out(
        archived(spark, tiled_roof), "total_roof_area", "area"
    )
    plan = planes_df._jdf.queryExecution().executedPlan().toString()
    plane_explode = next(line for line in plan.splitlines() if "Generate" in line)
    assert "building#" not in plane_explode
    assert to_sorted_tuples(planes_df) == [(150, 100, 4)] * len(CELLS)


def test_joins_handle_thousands_of_duplicate_keys(spark, tmp_path):
    empty_polygon = polygon({"edges": []}, {"edges": []})
    planes = [
        plane(),
        *[plane(polygon=empty_polygon, penetrations=[{"obstructionId": "o"}])] * 5999,
    ]
    vents = [{"id": "o", "ring": make_square_ring()}, *[{"id": "o"}] * 5999]
    data_dir = write_tables(tmp_path, [document(building(*planes), obstructions=vents)])
    for join_name in (
        "join_plane_rings",
        "join_plane_penetrations",
        "join_obstruction_edges",
    ):
        assert getattr(merges, join_name)(spark, data_dir).toArrow().num_rows == 24_000
    links_df = consistency.penetration_obstruction_links(spark, data_dir)
    assert (
        to_sorted_tuples(links_df.select("matches", "status"))
        == [(6000, "ambiguous")] * 5999
    )
