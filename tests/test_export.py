"""End-to-end tests for exporting a directory of synthetic site files to tables."""

import json
from pathlib import Path

import pytest

from ridgeline.jobs import compaction, export
from ridgeline.jobs.export import ExportOptions, export_folder, export_table, run_export
from ridgeline.plans import open_schema, wide
from ridgeline.sources.parsing import InvalidDocumentError, accepted, parse_documents
from tests.compare import read_csv_rows, select, to_sorted_tuples
from tests.documents import (
    building,
    document,
    make_files_df,
    plane,
    polygon,
    make_example_document,
)

PLANE_PREFIX = "siteModel_buildings_mountingPlanes_"


def write_folder(folder: Path, contents: dict[str, dict | str]) -> str:
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_text(
            content if isinstance(content, str) else json.dumps(content)
        )
    return str(folder)


def snapshot_folder(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    """Export one valid and three invalid files twice; return the output path and table shapes."""
    root = tmp_path_factory.mktemp("export")
    contents = {
        "good": make_example_document(),
        "v4.json": document(version="v4"),
        "cut": "{",
        "empty": "",
    }
    input_dir = write_folder(root / "in", contents)
    shapes = [
        to_sorted_tuples(export_folder(spark, input_dir, str(root / "out")))
        for _ in range(2)
    ]
    return root / "out", shapes


def test_export_reports_table_shapes_and_is_idempotent(exported):
    output_dir, (first_shapes, second_shapes) = exported
    assert first_shapes == second_shapes
    assert second_shapes == [
        ("buildingPolygon", 4, 5),
        ("correctedAngles", 17, 29),
        ("mountingPlanes", 17, 29),
        ("obstructions", 5, 14),
        ("rejected", 3, 5),
        ("statistics", 1, 18),
    ]
    assert [len(read_csv_rows(output_dir / name)) for name in wide.TABLES] == [17, 5, 4]


def test_csv_preserves_raw_angles_in_flattened_columns(exported):
    rows = read_csv_rows(exported[0] / "mountingPlanes")
    assert {row[PLANE_PREFIX + "pitchAngle"] for row in rows} == {"20.0", "37.5"}
    assert {row[PLANE_PREFIX + "penetrations_ring_edges_id"] for row in rows} == {
        "pen1",
        "",
    }
    assert {row["externalSiteModelSourceId"] for row in rows} == {""}
    assert (
        sum(bool(row[PLANE_PREFIX + "polygon_interiorRings_edges_id"]) for row in rows)
        == 3 * 2
    )


def test_corrected_angles_are_written_to_separate_table(spark, exported):
    corrected_df = spark.read.parquet(str(exported[0] / "correctedAngles"))
    angles_df = corrected_df.select(
        PLANE_PREFIX + "id", PLANE_PREFIX + "pitchAngle", PLANE_PREFIX + "azimuthAngle"
    ).distinct()
    assert to_sorted_tuples(angles_df) == [("p1", 30, 270), ("p2", 37.5, 90)]


def test_statistics_weight_planes_by_row_count(exported):
    (row,) = read_csv_rows(exported[0] / "statistics")
    stats = [
        float(row[f"area_{name}"])
        for name in ("count", "mean", "std", "min", "p25", "max")
    ]
    assert (row["material"], row["document_id"], row["total_std"]) == (
        "Shingle",
        "d1",
        "0.0",
    )
    assert stats == pytest.approx([17, 91.176471, 19.647631, 50, 100, 100])


def test_quarantine_stores_rejection_reason_and_raw_content(spark, exported):
    quarantine_df = spark.read.parquet(str(exported[0] / "rejected"))
    assert to_sorted_tuples(quarantine_df.select("file_name", "reason", "content")) == [
        ("cut", "malformed_json", "{"),
        ("empty", "malformed_json", ""),
        ("v4.json", "unsupported_version", json.dumps(document(version="v4"))),
    ]


def test_failed_strict_export_leaves_output_unchanged(spark, exported):
    before = snapshot_folder(exported[0])
    with pytest.raises(InvalidDocumentError, match="1: no_mounting_planes"):
        files_df = make_files_df(spark, document(), document(building()))
        run_export(files_df, str(exported[0]), ExportOptions(strict=True))
    assert snapshot_folder(exported[0]) == before


def test_missing_array_affects_only_its_parent_record(spark):
    variants = [make_example_document() for _ in range(5)]
    variant_planes = [
        variant["siteModel"]["buildings"][0]["mountingPlanes"] for variant in variants
    ]
    variant_planes[0][1]["polygon"]["exteriorRing"]["edges"] = []
    variant_planes[1][0]["penetrations"] = "None"
    del variant_planes[2][0]["polygon"]["interiorRings"]
    del variants[2]["siteModel"]["obstructions"][1]["ring"]
    variant_planes[3][1]["id"] = "p1"
    del variants[3]["siteModel"]["obstructions"][0]
    variants[4]["siteModel"]["obstructions"] = None

    documents_df = accepted(parse_documents(make_files_df(spark, *variants)))
    for flatten, expected in [
        (wide.wide_planes, [15, 10, 11, 17, 17]),
        (wide.wide_obstructions, [5, 5, 5, 1]),
    ]:
        counts_df = flatten(documents_df, ["file_name"]).groupBy("file_name").count()
        assert [count for _, count in to_sorted_tuples(counts_df)] == expected


def test_extra_fields_are_preserved_and_aligned_by_name(spark, tmp_path):
    outline = {
        "edges": [{"id": "e", "condition": "None", "start": {"x": 1, "y": 2, "z": 3}}]
    }
    extra_fields = {
        "checked": {"by": {"team": "north"}, "tags": ["a", "b"]},
        "height": 2.5,
        "note": "none",
        "Area": "other case",
        "centroid": {"x": 7},
        "centroid_x": "same name",
        "odd.`key`": True,
    }
    files_df = make_files_df(
        spark,
        document(building(plane("rich", polygon=polygon(outline), **extra_fields))),
        document(building(plane("poor", polygon=None, height="low", checked="None"))),
        document(building(plane("rejected", onlyHere=1)), version="v4"),
    )
    export_table(files_df, str(tmp_path), "mountingPlanes")
    rows = {
        row[PLANE_PREFIX + "id"]: row
        for row in read_csv_rows(tmp_path / "mountingPlanes")
    }
    expected = {
        "checked_by_team": ("north", ""),
        "checked_tags": ('["a","b"]', ""),
        "height": ("2.5", "low"),
        "note": ("", ""),
        "area": ("100.0", "100.0"),
        "Area_2": ("other case", ""),
        "centroid_x": ("7.0", ""),
        "centroid_x_2": ("same name", ""),
        "odd.`key`": ("true", ""),
        "polygon_exteriorRing_edges_condition": ("None", ""),
        "polygon_exteriorRing_edges_start_z": ("3", ""),
    }
    assert {
        name: (rows["rich"][PLANE_PREFIX + name], rows["poor"][PLANE_PREFIX + name])
        for name in expected
    } == expected
    assert PLANE_PREFIX + "onlyHere" not in rows["rich"]


def test_extra_fields_are_exported_to_obstruction_and_building_tables(spark, tmp_path):
    ring = {"edges": [{"id": "e", "kind": "Eave"}]}
    site = document(
        building(plane(), polygon=polygon(ring)),
        obstructions=[{"height": 3, "ring": ring}],
    )
    for name in ("obstructions", "buildingPolygon"):
        export_table(make_files_df(spark, site), str(tmp_path), name)
    (obstruction,), (edge,) = read_csv_rows(tmp_path / "obstructions"), read_csv_rows(
        tmp_path / "buildingPolygon"
    )
    assert obstruction["siteModel_obstructions_height"] == "3"
    assert obstruction["siteModel_obstructions_edges_kind"] == "Eave"
    assert edge["siteModel_buildings_polygon_exteriorRing_edges_kind"] == "Eave"


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_row_counts_and_rejections_match_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected_counts = select(
        data_dir,
        """
        SELECT unnest(['mountingPlanes', 'correctedAngles']), count(*) FROM file_wide_planes
        UNION ALL SELECT 'obstructions', count(*) FROM file_wide_obstructions
        UNION ALL SELECT 'buildingPolygon', count(*) FROM file_outline_edges
        UNION ALL SELECT 'rejected', count(reason) FROM file_verdicts
        UNION ALL SELECT 'statistics', count(DISTINCT (material, document_id)) FROM file_planes
        WHERE material IS NOT NULL AND document_id IS NOT NULL
        """,
    )
    assert (
        to_sorted_tuples(export.roof_batch_run(spark, data_dir).drop("column_count"))
        == expected_counts
    )
    expected_rejections = select(
        data_dir, "SELECT file_name, reason FROM file_verdicts WHERE reason IS NOT NULL"
    )
    assert (
        to_sorted_tuples(export.rejected_documents(spark, data_dir).drop("detail"))
        == expected_rejections
    )


def test_compaction_stores_any_version_and_quarantines_malformed_files(spark, tmp_path):
    contents = {"a": make_example_document(), "b": document(version="v9"), "c": "[]"}
    compacted_df = compaction.compact_folder(
        spark, write_folder(tmp_path / "in", contents), str(tmp_path)
    )
    counts_df = compaction.count_members(compacted_df).select(
        "file_name", "version", "planes", "edges"
    )
    assert to_sorted_tuples(counts_df) == [("a", "v2", 2, 20), ("b", "v9", 1, 8)]
    malformed_df = spark.read.parquet(str(tmp_path / "files" / "kind=malformed"))
    assert to_sorted_tuples(malformed_df.select("file_name", "content")) == [
        ("c", "[]")
    ]


def test_schemaless_flatten_supports_any_record_path(spark):
    files_df = make_files_df(
        spark,
        {
            "id": "a",
            "plan": {
                "arrays": [
                    {"name": "west", "panels": [{"watts": 400}, {"at": {"x": 1.5}}]}
                ]
            },
        },
        {"id": "b", "plan": {"arrays": [{"name": "east", "panels": "pending"}]}},
        "cut",
    )
    flat_df = open_schema.flatten_files(
        files_df, "plan.arrays.panels", ["id", "plan.arrays.name"]
    )
    assert flat_df.dtypes == [
        ("file_name", "string"),
        ("plan_arrays_panels_at_x", "double"),
        ("plan_arrays_panels_watts", "bigint"),
        ("id", "string"),
        ("plan_arrays_name", "string"),
    ]
    assert to_sorted_tuples(flat_df) == [
        ("0", None, 400, "a", "west"),
        ("0", 1.5, None, "a", "west"),
    ]
    assert open_schema.flatten_files(files_df, "plan.absent.panels").count() == 0


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_schemaless_flatten_returns_every_plane(spark, request, data):
    data_dir = request.getfixturevalue(data)
    flat_df = open_schema.flatten_any_record_path(spark, data_dir)
    expected = select(
        data_dir,
        """
        SELECT file_name, version, unnest([p.roofmaterialtype FOR p IN b.mountingplanes])
        FROM (SELECT file_name, version, unnest(sitemodel.buildings) AS b FROM file_parsed)
        """,
    )
    assert (
        to_sorted_tuples(
            flat_df.select("file_name", "version", PLANE_PREFIX + "roofMaterialType")
        )
        == expected
    )
