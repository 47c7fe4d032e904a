"""Tests for the CSV output, cost and shape of synthetic tables with thousands of added fields."""

import itertools
import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, size, udf

from ridgeline.jobs.export import ExportOptions, export_table, run_export, staged_files
from ridgeline.jobs.incremental import IncrementalExport
from ridgeline.operators import sparse
from ridgeline.plans import open_schema, unlisted, wide
from ridgeline.runtime import scratch
from ridgeline.runtime.filesystem import Location
from ridgeline.sources import discovery, sinks
from ridgeline.sources.parsing import InvalidDocumentError
from ridgeline.sources.tables import read_input_files
from tests.compare import read_csv_rows, to_sorted_tuples
from tests.documents import (
    building,
    document,
    make_files_df,
    plane,
    make_example_document,
)
from tests.plans import get_output_row_counts
from tests.test_added_fields import PLANE_PREFIX, PLANES_POINTER, site
from tests.test_storage import CSV_EDGE_CASE_CHARS

SPARSE_SCHEMA = "id string, cells map<string, string>"
CATALOG_SCHEMA = "field_path string, column_name string, position int"


def make_shaded_document(hours):
    return document(building(plane(shade={f"h{hour:05}": hour for hour in hours})))


def filled_in(row: dict[str, str]) -> frozenset:
    return frozenset(cell for cell in row.items() if cell[1])


def read_header(table_dir: Path) -> list[str]:
    return list(read_csv_rows(table_dir)[0])


def test_csv_round_trip_with_25000_columns(spark, tmp_path):
    files = make_files_df(
        spark,
        make_shaded_document(range(25_000)),
        make_shaded_document([7, 24_999]),
        document(),
    )
    declared_df = export_table(files, str(tmp_path), "mountingPlanes")
    assert to_sorted_tuples(declared_df.groupBy(PLANE_PREFIX + "area").count()) == [
        (100.0, 12)
    ]

    added_columns = [f"{PLANE_PREFIX}shade_h{hour:05}" for hour in range(25_000)]
    rows = read_csv_rows(tmp_path / "mountingPlanes")
    assert list(rows[0]) == [*declared_df.columns, *added_columns]
    populated_indices = [
        [n for n, name in enumerate(added_columns) if row[name] == str(n)]
        for row in rows
    ]
    assert sorted(map(len, populated_indices)) == [0] * 4 + [2] * 4 + [25_000] * 4

    sparse_rows = sinks.read_sparse_csv(
        spark, str(tmp_path / "mountingPlanes")
    ).collect()
    assert Counter(frozenset(row.cells.items()) for row in sparse_rows) == Counter(
        map(filled_in, rows)
    )
    wide_df = sinks.read_csv(spark, str(tmp_path / "mountingPlanes"))
    assert len(wide_df.columns) == 29 + 25_000
    boundary_values = to_sorted_tuples(
        wide_df.select(added_columns[0], added_columns[-1]).distinct()
    )
    assert boundary_values == [("0", "24999"), (None, "24999"), (None, None)]


def test_query_plan_size_is_independent_of_table_width(spark):
    def measure_plan(num_fields):
        with staged_files(
            make_files_df(spark, make_shaded_document(range(num_fields))),
            ExportOptions(),
        ) as staged:
            df = staged.flat("mountingPlanes")
            assert to_sorted_tuples(
                df.select(size(unlisted.ADDED_FIELDS)).distinct()
            ) == [(num_fields,)]
            return (
                df.columns,
                df._jdf.queryExecution().optimizedPlan().toString().count("#"),
            )

    assert measure_plan(4000) == measure_plan(10)


@pytest.mark.parametrize("name", wide.TABLES)
def test_sparse_csv_writer_matches_spark_csv_writer(
    spark, sample_dir, tmp_path, monkeypatch, name
):
    outputs = []
    for field_threshold in (0, 10_000):
        monkeypatch.setattr(sinks, "_FEW_FIELDS", field_threshold)
        export_table(
            read_input_files(spark, sample_dir, "partner_files"), str(tmp_path), name
        )
        outputs.append(
            sorted(tuple(row.items()) for row in read_csv_rows(tmp_path / name))
        )
    assert outputs[0] == outputs[1] and len(outputs[0][0]) > len(
        unlisted._DECLARED_COLUMNS[name]
    )


def test_special_characters_round_trip_and_large_catalog_bypasses_driver(
    strained, tmp_path, monkeypatch
):
    monkeypatch.delattr(Location, "read_bytes")
    texts = [
        "".join(chars) for chars in itertools.product(CSV_EDGE_CASE_CHARS, repeat=2)
    ]
    catalog = [(str(n), f"{text}{n}", -n) for n, text in enumerate(texts)]
    rows = [
        (t, {str(k): t for k in range(n % 7, len(texts), n + 1)})
        for n, t in enumerate(texts)
    ]
    rows += [
        ("no map", None),
        ("empty", {}),
        (None, {"unknown": "x", "3": None, "4": ""}),
    ]
    written = sinks.write_sparse_csv(
        strained.createDataFrame(rows, SPARSE_SCHEMA),
        "cells",
        strained.createDataFrame(catalog, CATALOG_SCHEMA),
        str(tmp_path),
        "table",
    )
    assert [list(row.items()) for row in read_csv_rows(tmp_path / "table")] == [
        [
            ("id", key or ""),
            *((name, (cells or {}).get(n) or "") for n, name, _ in catalog[::-1]),
        ]
        for key, cells in rows
    ]
    assert (
        written.width
        == 1 + len(texts)
        <= sinks._estimate_column_count(strained, str(tmp_path / "table"))
    )
    sparse_rows = sinks.read_sparse_csv(strained, str(tmp_path / "table")).collect()
    expected = Counter(map(filled_in, read_csv_rows(tmp_path / "table")))
    assert Counter(frozenset(row.cells.items()) for row in sparse_rows) == expected
    assert {row.id for row in written.leading.collect()} == {key for key, _ in rows}


def test_overwriting_with_empty_wide_table_keeps_header(spark, tmp_path):
    catalog = spark.createDataFrame(
        [(str(n), f"c{n}", n) for n in range(100)], CATALOG_SCHEMA
    )
    sparse_df = spark.createDataFrame([("a", {"1": "x"})], SPARSE_SCHEMA)
    for df in (sparse_df, sparse_df.limit(0)):
        written = sinks.write_sparse_csv(df, "cells", catalog, str(tmp_path), "table")
    assert written.leading.count() == 0
    assert len(sinks.read_csv(spark, str(tmp_path / "table")).columns) == 101


def test_export_flattens_planes_once_and_cleans_up_staging(
    spark, tmp_path, monkeypatch
):
    flattened_tables = []
    original_sparse_table = unlisted.sparse_table

    def spy_sparse_table(documents, table, keep):
        flattened_tables.append(table)
        return original_sparse_table(documents, table, keep).filter(count_rows_udf())

    row_counter = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda: row_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(unlisted, "sparse_table", spy_sparse_table)
    staging_before = set(
        Path(scratch.get_scratch_dir(spark).removeprefix("file:")).glob("staging-*")
    )
    shapes = to_sorted_tuples(
        run_export(
            make_files_df(
                spark, make_example_document(), make_shaded_document(range(70))
            ),
            str(tmp_path),
        )
    )
    with pytest.raises(InvalidDocumentError):
        run_export(make_files_df(spark, "{"), str(tmp_path), ExportOptions(strict=True))

    assert (
        sorted(flattened_tables) == sorted(wide.TABLES)
        and row_counter.value == 21 + 5 + 8
    )
    assert (
        set(
            Path(scratch.get_scratch_dir(spark).removeprefix("file:")).glob("staging-*")
        )
        == staging_before
    )
    assert {("mountingPlanes", 21, 99), ("correctedAngles", 21, 30)} <= set(shapes)
    corrected = spark.read.parquet(str(tmp_path / "correctedAngles"))
    assert (
        corrected.filter(
            col(unlisted.ADDED_FIELDS)[f"{PLANES_POINTER}/shade/h00069"] == "69"
        ).count()
        == 4
    )
    entries = (
        spark.read.parquet(str(tmp_path / "catalog")).orderBy("position").collect()
    )
    assert [entry.column_name for entry in entries] == read_header(
        tmp_path / "mountingPlanes"
    )[29:]


def test_rows_with_large_maps_are_stored_in_small_row_groups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_ENTRIES_PER_READ", 1000)
    export = IncrementalExport(spark, str(tmp_path))
    for num_fields in (400, 1):
        export.add(make_files_df(spark, make_shaded_document(range(num_fields))))
    export.store.compact()
    (part_file,) = (tmp_path / "mountingPlanes").glob("batch=[2-9]/*.parquet")
    metadata = pq.read_metadata(part_file)
    assert [metadata.row_group(n).num_rows for n in range(metadata.num_row_groups)] == [
        3,
        3,
        2,
    ]


def test_stored_table_expands_only_fields_under_requested_pointer(spark, tmp_path):
    export = IncrementalExport(spark, str(tmp_path))
    export.add(
        make_files_df(
            spark,
            make_shaded_document(range(3000)),
            site(mount={"a": 1, "b": "x"}, mounted=True),
        )
    )
    declared_columns = export.table("mountingPlanes", under="/nothing").columns
    mount_df = export.table("mountingPlanes", under=f"{PLANES_POINTER}/mount").drop(
        *declared_columns
    )
    assert mount_df.columns == [PLANE_PREFIX + "mount_a", PLANE_PREFIX + "mount_b"]
    assert to_sorted_tuples(mount_df.dropna()) == [("1", "x")]
    shade_df = export.table(
        "mountingPlanes", under=f"{PLANES_POINTER}/shade/h02999"
    ).drop(*declared_columns)
    assert to_sorted_tuples(shade_df.dropna()) == [("2999",)] * 4


def test_disabling_unlisted_fields_excludes_added_fields(spark, tmp_path):
    options = ExportOptions(unlisted_fields=False)
    shapes = run_export(
        make_files_df(spark, make_shaded_document(range(70))), str(tmp_path), options
    )
    assert {("mountingPlanes", 4, 29), ("correctedAngles", 4, 29)} <= set(
        to_sorted_tuples(shapes)
    )


def test_schema_discovery_parses_each_distinct_shape_once(spark, monkeypatch):
    captured, places_in = [], discovery.places_in
    monkeypatch.setattr(
        discovery,
        "places_in",
        lambda *args: captured.append(places_in(*args)) or captured[0],
    )
    records = [{"a": n, "b": {"c": f"text {n}"}} for n in range(500)]
    records += [{"b": {"c": "keys in another order"}, "a": 0}, {"a": 0.5}]
    df = open_schema.flatten_files(make_files_df(spark, *[{"r": records}] * 20), "r")
    assert df.dtypes == [
        ("file_name", "string"),
        ("r_a", "double"),
        ("r_b_c", "string"),
    ]
    assert df.count() == 502 * 20
    # Each distinct shape explodes into one row per leaf field, plus one empty string.
    assert get_output_row_counts(captured[0], "Generate") == [(2 + 1) + (1 + 1)]


def test_flatten_files_handles_very_wide_records(spark, monkeypatch):
    monkeypatch.setattr(sparse, "_CELLS_AT_ONCE", 5000)
    records = [
        {f"k{n:04}": n * row for n in range(row, 2000, row + 1)} for row in range(5)
    ]
    table = open_schema.flatten_files(
        make_files_df(spark, {"r": records}), "r"
    ).toArrow()
    actual = [
        {k[2:]: v for k, v in row.items() if type(v) is int}
        for row in table.to_pylist()
    ]
    assert actual == records


NUMBERS = [
    "1e400",
    "-1E-400",
    "1" * 40,
    "0." + "3" * 45,
    "2.50",
    "1e2",
    "-0",
    str(2**63),
]


def to_json_with_raw_numbers(content: dict) -> str:
    """Serialize to JSON, writing the strings in `NUMBERS` as unquoted numeric literals."""
    text = json.dumps(content)
    for number in NUMBERS:
        text = text.replace(f'"{number}"', number)
    return text


def test_added_numeric_fields_are_written_to_csv_verbatim(spark, tmp_path):
    fields = {f"n{n}": number for n, number in enumerate(NUMBERS)}
    text = to_json_with_raw_numbers(
        site(**fields, items=[*NUMBERS, {"in": "1e400"}, "1e400 ", "2" * 40])
    )
    export_table(make_files_df(spark, text), str(tmp_path), "mountingPlanes")
    (row,) = read_csv_rows(tmp_path / "mountingPlanes")
    assert {name: row[PLANE_PREFIX + name] for name in fields} == fields
    assert (
        row[PLANE_PREFIX + "items"]
        == f'[{",".join(NUMBERS)},{{"in":1e400}},"1e400 ","{"2" * 40}"]'
    )


def test_flatten_files_infers_numeric_types_only_when_lossless(spark):
    numeric_fields = {f"n{n}": number for n, number in enumerate(NUMBERS)}
    records = [
        {**numeric_fields, "id": 2**53 + 1, "mixed": 2**53 + 1},
        {"id": 1, "mixed": 0.5},
    ]
    df = open_schema.flatten_files(
        make_files_df(spark, to_json_with_raw_numbers({"r": records})), "r"
    )
    actual = df.orderBy(desc("r_id")).first()[1:]
    assert actual == (
        2**53 + 1,
        str(2**53 + 1),
        *NUMBERS[:4],
        2.5,
        100.0,
        0,
        str(2**63),
    )
