"""Tests for synthetic valid and malformed files that exceed Spark's JSON parser limits."""

import csv
import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from ridgeline.jobs.compaction import compact_files
from ridgeline.jobs.export import run_export
from ridgeline.plans import open_schema
from ridgeline.plans.wide import TABLES
from ridgeline.sources import exact, parsing
from ridgeline.sources.parsing import accepted, parse_documents, validate
from ridgeline.sources.tables import read_input_files
from tests.compare import assert_tables_equal, read_csv_rows, to_sorted_tuples
from tests.documents import document, make_files_df
from tests.test_added_fields import PLANE_PREFIX, site
from tests.test_parsing import VALID_JSON, is_json_object, get_rejection_reasons

PHOTO = "p" * 20_000_001
KEY = "k" * 50_001
DIGITS = "7" * 1001
DEPTH = 1001
DEEPLY_NESTED_LIST = "[" * 40_000 + "1e400" + "]" * 40_000


def make_json_with_raw_field(value: str, **fields: object) -> str:
    """Return site JSON with `value` inserted verbatim as the plane's `raw` field."""
    return json.dumps(site(raw="RAW", **fields)).replace('"RAW"', value)


def make_nested_json(depth: int) -> str:
    return '{"in":' * depth + "1" + "}" * depth


def test_entry_points_validate_consistently_without_data_loss(spark, tmp_path):
    valid = [
        site(photo=PHOTO, roofMaterialType=PHOTO),
        site(**{KEY: "long key"}),
        make_json_with_raw_field(DIGITS),
        make_json_with_raw_field(make_nested_json(DEPTH)),
        make_json_with_raw_field(make_nested_json(990)),
        make_json_with_raw_field(DEEPLY_NESTED_LIST),
    ]
    invalid = {
        make_json_with_raw_field(DIGITS).replace('"v2"', '"v4"'): "unsupported_version",
        make_json_with_raw_field(DIGITS) + " x": "malformed_json",
        make_json_with_raw_field(DEEPLY_NESTED_LIST[:-1]): "malformed_json",
        make_json_with_raw_field(
            DEEPLY_NESTED_LIST.replace("1e400", "NaN")
        ): "malformed_json",
    }
    files_df = make_files_df(spark, *valid, *invalid)
    expected = [
        (str(n), reason) for n, reason in enumerate(invalid.values(), len(valid))
    ]
    run_export(files_df, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "rejected"))
    for validated_df in (validate(files_df), parse_documents(files_df), quarantine_df):
        assert (
            to_sorted_tuples(validated_df.select("file_name", "reason").dropna())
            == expected
        )
    assert compact_files(files_df, str(tmp_path)).count() == len(valid) + 1

    csv.field_size_limit(2 * len(PHOTO))
    rows = read_csv_rows(tmp_path / "mountingPlanes")
    extra_fields = {
        (name, row[name]) for row in rows for name in list(row)[29:] if row[name]
    }
    assert {(name.removeprefix(PLANE_PREFIX), text) for name, text in extra_fields} == {
        ("photo", PHOTO),
        (KEY, "long key"),
        ("raw", DIGITS),
        ("raw" + "_in" * DEPTH, "1"),
        ("raw" + "_in" * 990, "1"),
        ("raw", DEEPLY_NESTED_LIST),
    }
    assert [row[PLANE_PREFIX + "roofMaterialType"] for row in rows].count(PHOTO) == 1


def test_schemaless_views_include_files_exceeding_parser_limits(spark):
    files_df = make_files_df(
        spark, make_json_with_raw_field(make_nested_json(DEPTH), **{KEY: [1, 2]})
    )
    fields_df = open_schema.list_plane_fields(files_df).filter(
        "length(field_path) > 100"
    )
    assert to_sorted_tuples(
        fields_df.select("field_path", "json_type", "number_value")
    ) == [
        (KEY, "array", 2),
        ("raw" + ".in" * DEPTH, "number", 1),
    ]
    assert (
        open_schema.profile_paths(files_df).filter("path LIKE '%.in'").count() == DEPTH
    )
    row = open_schema.flatten_files(
        files_df, "siteModel.buildings.mountingPlanes"
    ).first()
    assert (row[PLANE_PREFIX + KEY], row[PLANE_PREFIX + "raw" + "_in" * DEPTH]) == (
        "[1,2]",
        1,
    )


@pytest.mark.parametrize(
    ("data", "name"), [("sample_dir", "partner_files"), ("awkward_dir", "roof_files")]
)
def test_fallback_parser_matches_native_validation_results_and_tables(
    spark, request, data, name
):
    files_df = read_input_files(spark, request.getfixturevalue(data), name)
    oversized_content = regexp_replace(
        "content", r'\A\s*\{(?=\s*")', f'{{"pad": {DIGITS}, '
    )
    padded_df = files_df.withColumn("content", oversized_content)
    assert parsing.parse_json(padded_df).filter("json:version IS NOT NULL").isEmpty()

    def build_views(df):
        tables = [flatten(accepted(parse_documents(df))) for flatten in TABLES.values()]
        validated_df = validate(df).select("file_name", "reason")
        return validated_df, open_schema.list_plane_fields(df), *tables

    for fallback_df, native_df in zip(build_views(padded_df), build_views(files_df)):
        assert_tables_equal(fallback_df, native_df)


def test_fallback_parser_rejects_malformed_json(spark):
    rng = random.Random(1)
    padded_json = f'{VALID_JSON[:-1]}, "pad": {DIGITS}}}'
    positions = [rng.randrange(len(VALID_JSON)) for _ in range(300)]
    texts = [
        padded_json[:pos]
        + rng.choice('{}[]",:\\ \n0-.e')
        + padded_json[pos + pos % 2 :]
        for pos in positions
    ]
    malformed_flags = [
        reason == "malformed_json" for reason in get_rejection_reasons(spark, *texts)
    ]
    native_reasons = get_rejection_reasons(
        spark, *(text.replace(DIGITS, "7") for text in texts)
    )
    assert malformed_flags == [reason == "malformed_json" for reason in native_reasons]
    assert malformed_flags == [not is_json_object(text) for text in texts]


def test_parsers_agree_on_unpaired_surrogates_and_number_to_string_coercion(spark):
    text = VALID_JSON.replace('"d1"', r'"\ud800 \\ud800 \ud83c\udf31 \udf31"')
    text = text.replace('"i1"', "120.00")
    files_df = make_files_df(spark, text, f'{text[:-1]}, "pad": {DIGITS}}}')
    actual = to_sorted_tuples(parse_documents(files_df).select("id", "installationId"))
    assert actual == [("? \\ud800 🌱 ?", "120")] * 2


@given(
    st.recursive(
        st.none()
        | st.booleans()
        | st.integers()
        | st.floats(-1e300, 1e300)
        | st.text(),
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
        max_leaves=20,
    )
)
def test_arrays_serialize_to_compact_json_with_sorted_keys(value):
    parsed = exact.load_object(json.dumps({"items": [value]}, indent=1).encode())
    expected = json.dumps(
        [value], ensure_ascii=False, separators=(",", ":"), sort_keys=True
    )
    assert exact.as_text(parsed["items"]) == expected


@pytest.mark.parametrize(
    "look", [parse_documents, validate, open_schema.list_plane_fields]
)
def test_python_fallback_runs_only_for_files_exceeding_parser_limits(
    spark, monkeypatch, look
):
    fallback_calls = spark.sparkContext.accumulator(0)
    load = exact.load_object
    monkeypatch.setattr(
        exact, "load_object", lambda content: fallback_calls.add(1) or load(content)
    )
    look(
        make_files_df(
            spark,
            document(),
            site(note="n" * 5000),
            "{",
            make_json_with_raw_field(DIGITS),
        )
    ).collect()
    assert fallback_calls.value == 1
