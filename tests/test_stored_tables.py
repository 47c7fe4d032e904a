"""Tests for the tables written by archive jobs, beyond what the SQL cross-checks cover."""

import json

import pytest
from pyspark.sql.functions import col

from ridgeline.crosscheck import get_query_sql
from ridgeline.jobs import corrections, rebuild, refresh, relational
from ridgeline.plans.entities import planes
from ridgeline.runtime.filesystem import Location
from ridgeline.schema import DOCUMENT_SCHEMA
from ridgeline.sources.tables import DocumentTable, archive, feed
from tests.compare import assert_tables_equal, run_sql, to_sorted_tuples
from tests.documents import (
    building,
    document,
    plane,
    polygon,
    ring,
    make_example_document,
    write_tables,
)

LATER = "2024-06-01T00:00:00Z"


def test_apply_handles_out_of_order_and_duplicate_batches(spark, awkward_dir, tmp_path):
    table = refresh.CurrentPlanes(spark, str(tmp_path))
    table.load(archive(spark, awkward_dir).read())
    deliveries = feed(spark, awkward_dir).read()
    for predicate in ("delivery_id >= 60", "delivery_id < 90", "true"):
        table.apply(deliveries.filter(predicate))
    assert_tables_equal(
        table.read(), run_sql(awkward_dir, get_query_sql(refresh.refresh_plane_table))
    )
    assert spark.read.parquet(str(tmp_path / table.TABLE / "batch=3")).count() == 0


def test_interrupted_apply_keeps_old_planes_until_restart(spark, tmp_path, monkeypatch):
    revised = document(building(), dateCreated=LATER)
    data_dir = write_tables(tmp_path, [document()], [revised, document(id="new")])
    table = refresh.CurrentPlanes(spark, str(tmp_path / "out"))
    table.load(archive(spark, data_dir).read())

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Location, "create_text", raise_interrupted)
        table.apply(feed(spark, data_dir).read())
    restarted = refresh.CurrentPlanes(spark, str(tmp_path / "out"))
    assert to_sorted_tuples(restarted.read().select("document_id")) == [("d1",)]
    restarted.refresh(archive(spark, data_dir), feed(spark, data_dir))
    assert to_sorted_tuples(restarted.read().select("document_id")) == [("new",)]


def test_current_documents_preserve_plane_fields_from_both_schemas(spark, tmp_path):
    old = document(building(plane(coordinateSystem={"origin": {"x": 3.0}})), id="old")
    new = document(building(plane(solarAccess="0.9")), id="new")
    deliveries = [
        new,
        {**new, "dateCreated": LATER},
        document(id="None"),
        document(version="v4"),
    ]
    data_dir = write_tables(
        tmp_path, [old], [*deliveries, {**deliveries[-1], "delivery_id": 4}]
    )
    table = refresh.CurrentDocuments(spark, str(tmp_path / "out"))
    table.load(archive(spark, data_dir).read())
    for predicate in ("delivery_id != 2", "true"):
        table.apply(feed(spark, data_dir).read().filter(predicate))

    stored = planes(table.read(), "id", "action", "row_key", "origin_x", "solar_access")
    assert to_sorted_tuples(stored) == [
        ("new", "inserted", 2, None, 0.9),
        ("old", "kept", 1, 3, None),
    ]
    assert to_sorted_tuples(planes(table.set_aside(), "origin", "reason", "area")) == [
        ("delivery_id=3", "missing_id", 100),
        ("delivery_id=4", "unsupported_version", 100),
    ]


def test_retracting_extreme_area_preserves_precision_of_totals(spark, tmp_path):
    def make_site(document_id, area, material="Shingle", **fields):
        return document(
            building(plane(area=area, roofMaterialType=material)),
            id=document_id,
            **fields,
        )

    before = [
        make_site("a", "0.1"),
        make_site("b", "1e300"),
        make_site("c", "0.7", "Slate"),
    ]
    after = [
        make_site("b", "0.2", dateCreated=LATER),
        make_site("c", "None", "Metal", dateCreated=LATER),
    ]
    data_dir = write_tables(tmp_path, before, after)
    totals = refresh.MaterialTotals(spark, str(tmp_path / "out"))
    for _ in range(2):
        totals.refresh(archive(spark, data_dir), feed(spark, data_dir))
        assert to_sorted_tuples(totals.read()) == [
            ("Metal", 1, 0),
            ("Shingle", 2, pytest.approx(0.3)),
        ]


def test_corrected_documents_differ_only_in_their_angles(spark, tmp_path):
    invalid_building = building(
        plane("", pitchAngle="steep", azimuthAngle=" -10 ", area="None"), None
    )
    data_dir = write_tables(
        tmp_path, [document(invalid_building, None), document(siteModel=None)]
    )
    documents = archive(spark, data_dir).read()
    written = corrections.write_corrections(documents, str(tmp_path))

    expected = [
        row.asDict(recursive=True) for row in documents.orderBy("doc_key").collect()
    ]
    expected[0]["siteModel"]["buildings"][0]["mountingPlanes"][0].update(
        pitchAngle=None, azimuthAngle=90
    )
    assert [
        row.asDict(recursive=True) for row in written.orderBy("doc_key").collect()
    ] == expected
    part_files = (tmp_path / "correctedDocuments").glob("*.json")
    records = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    assert sorted(
        (record["doc_key"], record["installationId"]) for record in records
    ) == [
        (1, "i1"),
        (2, "i1"),
    ]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("model")
    relational.load_model(
        archive(spark, write_tables(model_dir, [make_example_document()])),
        str(model_dir),
    )
    return {
        name: spark.read.parquet(str(model_dir / name))
        for name in relational.MODEL_KEYS
    }


def test_model_keys_are_derived_from_array_positions(model):
    assert to_sorted_tuples(
        model["rings"].select("ring_key", "parent_table", "parent_key", "kind")
    ) == [
        ("1/b1/p1/n1/r0", "penetrations", "1/b1/p1/n1", "penetration"),
        ("1/b1/p1/r0", "planes", "1/b1/p1", "exterior"),
        ("1/b1/p1/r1", "planes", "1/b1/p1", "interior"),
        ("1/b1/p2/r0", "planes", "1/b1/p2", "exterior"),
        ("1/b1/r0", "buildings", "1/b1", "exterior"),
        ("1/o1/r0", "obstructions", "1/o1", "obstruction"),
    ]
    interior_edges = (
        model["edges"].filter("ring_key = '1/b1/p1/r1'").select("edge_no", "x", "y")
    )
    assert to_sorted_tuples(interior_edges) == [(1, 1, 1), (2, 1, 2), (3, 2, 1)]


def test_integrity_check_detects_duplicate_keys_and_orphans(model):
    edges = model["edges"]
    corrupted_model = {
        **model,
        "buildings": model["buildings"].limit(0),
        "edges": edges.union(edges).union(
            edges.withColumn("edge_no", col("edge_no") + 64)
        ),
    }
    report = {
        name: counts
        for name, *counts in to_sorted_tuples(
            relational.check_referential_integrity(corrupted_model)
        )
    }
    assert report["buildings"] == [0, 0, 0, 0]
    assert report["planes"] == [2, 2, 0, 2]
    assert report["rings"] == [6, 6, 4, 1]
    assert report["edges"] == [60, 40, 6, 0]


def test_rings_and_edges_share_one_archive_scan(spark, tmp_path, monkeypatch):
    scans, original_read = [], DocumentTable.read
    monkeypatch.setattr(
        DocumentTable,
        "read",
        lambda *args: scans.append(args[1:]) or original_read(*args),
    )
    data_dir = write_tables(tmp_path, [make_example_document()])
    relational.write_model(archive(spark, data_dir), str(tmp_path))
    assert len(scans) == 6 and sum("outline" in parts for parts in scans) == 1


def test_rebuild_preserves_all_fields_and_array_order(spark, tmp_path):
    interior_ring = {"windingDirection": "Clockwise", **ring((1, 1), (1, 2), (2, 1))}
    ordered_planes = [plane(f"p{n % 3}", area=str(n)) for n in range(12)]
    edge_case_plane = plane(
        "None", polygon=polygon(ring(), ring(), interior_ring), penetrations=[None]
    )
    sites = [
        document(building(*ordered_planes), building(edge_case_plane)),
        document(siteModel=None),
    ]
    relational.write_model(archive(spark, write_tables(tmp_path, sites)), str(tmp_path))
    for _ in range(2):
        rebuilt = rebuild.rebuild(spark, str(tmp_path), str(tmp_path))

    def get_field_tree(data_type):
        data_type = getattr(data_type, "elementType", data_type)
        return {
            field.name: get_field_tree(field.dataType)
            for field in getattr(data_type, "fields", [])
        }

    assert get_field_tree(rebuilt.schema) == {
        "doc_key": {},
        **get_field_tree(DOCUMENT_SCHEMA),
    }
    part_files = (tmp_path / "rebuiltDocuments").glob("*.json")
    records = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    full_site, empty_site = (
        record["siteModel"]
        for record in sorted(records, key=lambda record: record["doc_key"])
    )
    assert empty_site == {"buildings": [], "obstructions": []}
    assert [
        rebuilt_plane["area"]
        for rebuilt_plane in full_site["buildings"][0]["mountingPlanes"]
    ] == list(range(12))
    (rebuilt_plane,) = full_site["buildings"][1]["mountingPlanes"]
    assert (rebuilt_plane["id"], rebuilt_plane["polygon"]) == (
        None,
        polygon(ring(), interior_ring),
    )
    assert rebuilt_plane["penetrations"] == [
        {"id": None, "obstructionId": None, "ring": {"edges": []}}
    ]
