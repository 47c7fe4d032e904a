"""Schemaless export of arbitrary record paths. All files except the sample data are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from ridgeline.jobs.records import export_records, read_records
from ridgeline.plans.open_schema import flatten_files
from ridgeline.runtime.filesystem import Location
from ridgeline.runtime.scratch import get_scratch_dir
from ridgeline.schema import PLANES
from ridgeline.sources import sinks
from ridgeline.sources.tables import read_input_files
from tests.compare import read_csv_rows, to_sorted_tuples
from tests.documents import make_files_df


@pytest.fixture(params=[0, 10_000], ids=["assembled", "native"])
def either_writer(request, monkeypatch):
    """Run a test with CSV lines assembled in tasks, and again with Spark's native CSV writer."""
    monkeypatch.setattr(sinks, "_FEW_FIELDS", request.param)


def test_export_preserves_number_format_and_nulls_sentinels_only_in_typed_columns(
    spark, tmp_path, either_writer
):
    content = """{"id": "d", "r": [
        {"n": 2.50, "t": "None", "a": {"b": true}, "a_b": 1e400, "l": [1.0, {}]},
        {"n": "None", "t": "x,\\n\\"y", "a": "none", "N": 7},
        null]}"""
    catalog = export_records(
        make_files_df(spark, content, "{", "[]"), str(tmp_path), "r", ["id", "no"]
    )
    assert to_sorted_tuples(
        catalog.select("position", "pointer", "column_name", "data_type")
    ) == [
        (0, "/r/N", "r_N", "bigint"),
        (1, "/r/a/b", "r_a_b", "boolean"),
        (2, "/r/a_b", "r_a_b_2", "string"),
        (3, "/r/l", "r_l", "string"),
        (4, "/r/n", "r_n_2", "double"),
        (5, "/r/t", "r_t", "string"),
        (6, "/id", "id", "string"),
        (7, "/no", "no", "string"),
    ]
    assert [list(row.values())[1:] for row in read_csv_rows(tmp_path / "records")] == [
        ["", "true", "1e400", "[1.0,{}]", "2.50", "None", "d", ""],
        ["7", "", "", "", "", 'x,\n"y', "d", ""],
        ["", "", "", "", "", "", "d", ""],
    ]


def test_partner_planes_round_trip_matches_flattened_files(spark, sample_dir, tmp_path):
    files_df = read_input_files(spark, sample_dir, "partner_files")
    ancestors = ["id", "version"]
    export_records(files_df, str(tmp_path), PLANES, ancestors)
    flat_df = flatten_files(files_df, PLANES, ancestors)
    actual_df = read_records(spark, str(tmp_path), flat_df.columns)
    assert list(read_csv_rows(tmp_path / "records")[0]) == flat_df.columns
    assert (
        actual_df.dtypes == flat_df.dtypes and len(flat_df.columns) > sinks._FEW_FIELDS
    )
    expected = [
        tuple(None if value == "" else value for value in row)
        for row in flat_df.collect()
    ]
    assert sorted(map(tuple, actual_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_export_of_25k_columns_collects_few_rows_to_driver(
    strained, tmp_path, monkeypatch
):
    collected = []
    original_collect = DataFrame.collect

    def spy_collect(df):
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(DataFrame, "collect", spy_collect)
    monkeypatch.delattr(Location, "read_bytes")
    records = [
        {f"k{n:05}": n for n in range(25_000)},
        {"k00007": 0.5, "k24999": "none"},
    ]
    catalog = export_records(
        make_files_df(strained, {"r": records}), str(tmp_path), "r"
    )
    selected_df = read_records(strained, str(tmp_path), ["r_k24999", "r_k00007"]).drop(
        "file_name"
    )
    assert sum(map(len, collected)) < 100 and catalog.count() == 25_000
    assert to_sorted_tuples(selected_df) == [(24_999, 7.0), (None, 0.5)]
    dense_row, _ = read_csv_rows(tmp_path / "records")
    assert list(dense_row.values())[1:] == list(map(str, range(25_000)))


def test_empty_export_writes_header_and_cleans_up_staging(
    spark, tmp_path, either_writer
):
    scratch_dir = Path(get_scratch_dir(spark).removeprefix("file:"))
    initial_staging_dirs = set(scratch_dir.glob("staging-*"))
    files_df = make_files_df(spark, {"r": [{"a": 1}]})
    for batch_df in (files_df, files_df.limit(0)):
        export_records(batch_df, str(tmp_path), "r", ["id"])
    output_df = sinks.read_csv(spark, str(tmp_path / "records"))
    assert output_df.columns == ["file_name", "r", "id"] and output_df.count() == 0
    assert set(scratch_dir.glob("staging-*")) == initial_staging_dirs
    with pytest.raises(KeyError, match="r_a"):
        read_records(spark, str(tmp_path), ["r_a"])
