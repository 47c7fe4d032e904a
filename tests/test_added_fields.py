"""Test schema evolution for sender-added fields: columns, naming and catalog. Files are synthetic."""

import json
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from ridgeline.jobs import evolution, export, incremental
from ridgeline.jobs.export import ExportOptions, export_table
from ridgeline.jobs.incremental import IncrementalExport
from ridgeline.plans import open_schema, wide
from ridgeline.schema import DOCUMENT_SCHEMA, type_at
from ridgeline.sources.sinks import read_csv
from tests.compare import read_csv_rows, to_sorted_tuples
from tests.documents import (
    NOON,
    building,
    document,
    make_files_df,
    make_files_table,
    plane,
    polygon,
    make_square_ring,
)

PLANE_PREFIX = "siteModel_buildings_mountingPlanes_"
PLANES_POINTER = "/siteModel/buildings/mountingPlanes"


def site(**fields):
    """Build a document with a single plane that has no edges, so it flattens to one row."""
    return document(building(plane(polygon=None, **fields)))


def nested(depth, value):
    return json.loads('{"in":' * depth + json.dumps(value) + "}" * depth)


def collect_added_values(spark, tmp_path, *contents, **options):
    """Export the plane table and return the sorted non-empty values of each added column."""
    files_df = make_files_df(spark, *contents)
    export_table(files_df, str(tmp_path), "mountingPlanes", ExportOptions(**options))
    rows = read_csv_rows(tmp_path / "mountingPlanes")
    added_columns = rows[0].keys() - set(wide.SHORT_PLANE_NAMES.values())
    return {
        c.removeprefix(PLANE_PREFIX): sorted(row[c] for row in rows if row[c])
        for c in added_columns
    }


def test_flattens_wide_and_deeply_nested_objects(spark, tmp_path):
    hourly = {f"h{hour}": hour for hour in range(201)}
    contents = (
        site(shade={"jan": 1}),
        site(shade=hourly),
        site(deep=nested(400, "bottom")),
    )
    assert collect_added_values(spark, tmp_path, *contents) == {
        "shade_jan": ["1"],
        **{f"shade_{key}": [str(value)] for key, value in hourly.items()},
        "deep" + "_in" * 400: ["bottom"],
    }


def test_rejected_file_does_not_add_columns_or_fail_export(spark, tmp_path):
    oversized_plane = plane(**dict.fromkeys(map(str, range(10_001)), 0))
    assert (
        collect_added_values(
            spark, tmp_path, site(), document(building(oversized_plane, polygon=None))
        )
        == {}
    )


def test_keep_whole_option_preserves_object_as_json(spark, tmp_path):
    contents = site(shade={"jan": 1, "feb": {"x": 2}}, mount={"type": "rail"})
    actual = collect_added_values(
        spark, tmp_path, contents, keep_whole=[f"{PLANES_POINTER}/shade"]
    )
    assert actual == {"shade": ['{"feb":{"x":2},"jan":1}'], "mount_type": ["rail"]}


def test_mixed_type_field_preserves_values(spark, tmp_path):
    values = [
        {"type": "rail"},
        "flat",
        2.5,
        True,
        [1, {"a": None}],
        [],
        {},
        None,
        "None",
    ]
    assert collect_added_values(
        spark, tmp_path, *(site(mount=value) for value in values)
    ) == {
        "mount": ["2.5", '[1,{"a":null}]', "[]", "flat", "true"],
        "mount_type": ["rail"],
    }


def test_reads_arbitrary_keys_and_does_not_flatten_declared_fields(spark, tmp_path):
    keys = ["", "a.b", "a/b~0", 'it\'s "so"?', "`", "]\\", "#0", "größe", "İ", "i"]
    contents = site(
        x={key: {key: n} for n, key in enumerate(keys)}, area={"m2": 9}, centroid="low"
    )
    non_array_doc = site(penetrations={"ring": {"edges": {"z": 1}}})
    actual = collect_added_values(spark, tmp_path, contents, non_array_doc)
    assert sorted(actual.values()) == [[str(n)] for n in range(len(keys))]
    assert actual['x_it\'s "so"?_it\'s "so"?'] == ["3"]


def test_added_field_colliding_with_declared_column_gets_suffix(spark, tmp_path):
    colliding_doc = document(
        building(plane(polygon_exteriorRing_edges_id="X")),
        obstructions=[
            {"edges_id": "Y", "edges": {"id": "Z"}, "ring": make_square_ring()}
        ],
    )
    for name, column, expected in [
        ("mountingPlanes", wide.SHORT_PLANE_NAMES["exterior_id"], ("X",)),
        ("obstructions", wide.SHORT_OBSTRUCTION_NAMES["edge_id"], ("Z", "Y")),
    ]:
        export_table(make_files_df(spark, colliding_doc), str(tmp_path), name)
        exported_df = read_csv(spark, str(tmp_path / name))
        actual_df = exported_df.select(
            column, *(f"{column}_{n + 2}" for n in range(len(expected)))
        )
        assert to_sorted_tuples(actual_df) == [
            (f"e{n}", *expected) for n in range(1, 5)
        ]


def test_column_mapping_is_stable_across_batches_and_restarts(spark, tmp_path):
    outline = polygon({"edges": [{"kind": "None"}, {"kind": ""}]})
    later_doc = document(
        building(plane(a={"b": "nested"}, a_b="flat", A_B="none", polygon=outline))
    )
    contents = {"nov": site(a_b="first"), "dec": later_doc}
    files_table = make_files_table(contents, {"dec": NOON + timedelta(days=30)})
    for landed_files in (files_table[:1], files_table):
        export_job = IncrementalExport(spark, str(tmp_path))
        export_job.run(spark.createDataFrame(landed_files))

    edge_path = "polygon/exteriorRing/edges/kind"
    assert to_sorted_tuples(
        evolution.publish_csv_tables(export_job).drop("table_name")
    ) == [
        (f"{PLANES_POINTER}/a/b", PLANE_PREFIX + "a_b_3", "2024-12", 2),
        (f"{PLANES_POINTER}/a_b", PLANE_PREFIX + "a_b", "2024-11", 3),
        (
            f"{PLANES_POINTER}/{edge_path}",
            PLANE_PREFIX + edge_path.replace("/", "_"),
            "2024-12",
            1,
        ),
    ]
    rows = read_csv_rows(tmp_path / "csv" / "mountingPlanes")
    actual = {
        (row["file_name"], row[PLANE_PREFIX + "a_b"], row[PLANE_PREFIX + "a_b_3"])
        for row in rows
    }
    assert actual == {("nov", "first", ""), ("dec", "flat", "nested")}


def expected_added_fields(text):
    """Yield (table, JSON pointer, row count) for each non-empty undeclared leaf field.

    Pure-Python reference implementation. Yields nothing for a rejected file.
    """

    def get_nested(value, *keys):
        for key in keys:
            value = value.get(key) if isinstance(value, dict) else None
        return value

    def get_list(value, *keys):
        return items if isinstance(items := get_nested(value, *keys), list) else []

    def iter_undeclared_leaves(value, schema, path):
        if isinstance(value, dict) and (schema is None or hasattr(schema, "names")):
            for key, child in value.items():
                child_schema = (
                    schema[key].dataType if schema and key in schema.names else None
                )
                escaped_key = key.replace("~", "~0").replace("/", "~1")
                yield from iter_undeclared_leaves(
                    child, child_schema, f"{path}/{escaped_key}"
                )
        elif schema is None:
            yield path, value

    def find_added_fields(table, path, records, row_count):
        null_markers = (
            [None, ""] if path.endswith("edges") else [None, "", "None", "none"]
        )
        schema = type_at(DOCUMENT_SCHEMA, path.split("/")[1:]).elementType
        leaves = (
            leaf
            for record in records
            for leaf in iter_undeclared_leaves(record, schema, path)
        )
        return [
            (table, pointer, row_count)
            for pointer, value in leaves
            if value not in null_markers
        ]

    try:
        root = json.loads(text, parse_constant=int)
    except ValueError:
        return
    buildings = get_list(root, "siteModel", "buildings")
    planes = [
        roof_plane
        for bldg in buildings
        for roof_plane in get_list(bldg, "mountingPlanes")
    ]
    all_have_polygons = all(
        isinstance(get_nested(bldg, "polygon"), dict) for bldg in buildings
    )
    if not (
        get_nested(root, "version") in ("v1", "v2", "v3")
        and planes
        and all_have_polygons
    ):
        return
    exterior_path = "polygon", "exteriorRing", "edges"
    for roof_plane in planes:
        interior_rings, penetrations = get_list(
            roof_plane, "polygon", "interiorRings"
        ), get_list(roof_plane, "penetrations")
        exterior_edges = get_list(roof_plane, *exterior_path)
        interior_edges = [
            edge for ring in interior_rings for edge in get_list(ring, "edges")
        ]
        penetration_edges = [
            edge
            for penetration in penetrations
            for edge in get_list(penetration, "ring", "edges")
        ]
        n_polygon_rows = max(len(exterior_edges + interior_edges), 1)
        n_penetration_rows = max(len(penetration_edges), 1)
        yield from find_added_fields(
            "mountingPlanes",
            PLANES_POINTER,
            [roof_plane],
            n_polygon_rows * n_penetration_rows,
        )
        yield from find_added_fields(
            "mountingPlanes",
            "/".join([PLANES_POINTER, *exterior_path]),
            exterior_edges,
            n_penetration_rows,
        )
        yield from find_added_fields(
            "mountingPlanes",
            f"{PLANES_POINTER}/polygon/interiorRings/edges",
            interior_edges,
            n_penetration_rows,
        )
        yield from find_added_fields(
            "mountingPlanes",
            f"{PLANES_POINTER}/penetrations/ring/edges",
            penetration_edges,
            n_polygon_rows,
        )
    for obstruction in get_list(root, "siteModel", "obstructions"):
        edges = get_list(obstruction, "ring", "edges")
        yield from find_added_fields(
            "obstructions", "/siteModel/obstructions", [obstruction], max(len(edges), 1)
        )
        yield from find_added_fields(
            "obstructions", "/siteModel/obstructions/ring/edges", edges, 1
        )
    for bldg in buildings:
        path = "/".join(["/siteModel/buildings", *exterior_path])
        yield from find_added_fields(
            "buildingPolygon", path, get_list(bldg, *exterior_path), 1
        )


def test_added_partner_fields_match_python_reference(spark, sample_dir):
    files = (
        pq.read_table(f"{sample_dir}/partner_files.parquet")
        .sort_by("landed_at")
        .to_pylist()
    )
    row_counts, first_month = Counter(), {}
    for file in files:
        for table, pointer, count in expected_added_fields(file["content"]):
            row_counts[table, pointer] += count
            first_month.setdefault((table, pointer), f"{file['landed_at']:%Y-%m}")
    catalog = to_sorted_tuples(evolution.evolve_export_schema(spark, sample_dir))
    assert (
        len({(table, column.lower()) for table, _, column, *_ in catalog})
        == len(catalog)
        > 200
    )
    assert [(*row[:2], *row[3:]) for row in catalog] == [
        (*key, first_month[key], count) for key, count in sorted(row_counts.items())
    ]


@pytest.fixture(scope="module")
def batch_run_widths(spark, sample_dir):
    shapes = to_sorted_tuples(export.roof_batch_run(spark, sample_dir))
    return {name: n_columns for name, _, n_columns in shapes if name in wide.TABLES}


@pytest.mark.parametrize(
    "query", [incremental.resumable_export, incremental.replay_quarantine]
)
def test_incremental_exports_preserve_all_columns(
    spark, sample_dir, tmp_path, monkeypatch, batch_run_widths, query
):
    monkeypatch.setattr(incremental, "fresh_folder", lambda *_: str(tmp_path))
    query(spark, sample_dir)
    for name, n_columns in batch_run_widths.items():
        stored_df = IncrementalExport(spark, str(tmp_path)).table(name)
        assert len(stored_df.drop("file_name", "landed_at").columns) == n_columns
    assert batch_run_widths["mountingPlanes"] > len(wide.SHORT_PLANE_NAMES)


def test_flatten_infers_types_ignoring_null_markers_and_is_case_sensitive(spark):
    first = {
        "n": 1,
        "x": 1,
        "mixed": 1,
        "flag": True,
        "items": [{"a": 1}],
        "long": 10**30,
    }
    second = {
        "n": "None",
        "x": 1.5,
        "mixed": {"low": 2},
        "flag": None,
        "deep": nested(30, 7),
    }
    files_df = make_files_df(spark, {"id": "a", "ID": "b", "r": [first, second]}, "cut")
    flattened_df = open_schema.flatten_files(files_df, "r", ["id", "ID", "absent"])
    assert list(zip(flattened_df.columns, *flattened_df.orderBy("r_x").collect())) == [
        ("file_name", "0", "0"),
        ("r_deep" + "_in" * 30, None, 7),
        ("r_flag", True, None),
        ("r_items", '[{"a":1}]', None),
        ("r_long", str(10**30), None),
        ("r_mixed", 1, None),
        ("r_mixed_low", None, 2),
        ("r_n", 1, None),
        ("r_x", 1.0, 1.5),
        ("id", "a", "a"),
        ("ID_2", "b", "b"),
        ("absent", None, None),
    ]
