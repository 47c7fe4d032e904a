"""Parsing and validation of site files. The invalid files are synthetic."""

import json
import random

import pytest

from ridgeline.plans.entities import planes
from ridgeline.sources.parsing import (
    InvalidDocumentError,
    parse_documents,
    require_valid,
    validate,
)
from tests.documents import building, document, make_files_df, plane

VALID_JSON = json.dumps(document())


def get_rejection_reasons(spark, *contents, **options):
    results = validate(make_files_df(spark, *contents), **options).collect()
    assert all((row.reason is None) == (row.detail is None) for row in results)
    return [row.reason for row in sorted(results, key=lambda row: int(row.file_name))]


def is_json_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_validation_requires_single_strict_json_object(spark):
    texts = [
        "",
        "null",
        "[]",
        f"[{VALID_JSON}]",
        VALID_JSON[:-1],
        VALID_JSON + " x",
        VALID_JSON + VALID_JSON,
        VALID_JSON + "]",
        VALID_JSON + ",1",
        VALID_JSON + ",1] and more",
        VALID_JSON.replace('"', "'"),
        VALID_JSON[:-1] + ",}",
        VALID_JSON[:-1] + ', "n": NaN}',
        VALID_JSON[:-1] + ', "n": 01}',
        VALID_JSON[:-1] + ', "n": "raw\nbreak"}',
        "// note\n" + VALID_JSON,
        "\ufeff" + VALID_JSON,
    ]
    assert get_rejection_reasons(spark, *texts) == ["malformed_json"] * len(texts)


def test_spark_and_python_agree_on_validity_of_fuzzed_json(spark):
    rng = random.Random(0)
    texts = []
    for _ in range(600):
        pos = rng.randrange(len(VALID_JSON) + 1)
        texts.append(
            VALID_JSON[:pos]
            + rng.choice(["", *'{}[]",:\\ \t0-.e'])
            + VALID_JSON[pos + rng.randrange(3) :]
        )
    malformed = [
        reason == "malformed_json" for reason in get_rejection_reasons(spark, *texts)
    ]
    assert malformed == [not is_json_object(text) for text in texts]
    assert 100 < sum(malformed) < 500


def test_first_failed_check_determines_rejection_reason(spark):
    building_without_polygon = building(plane(), polygon=None)
    cases = [
        (f" \r\n{VALID_JSON}\t\n", None),
        (document(building(None, polygon={})), None),
        (document(building(plane(area="steep", extra=[1]))), None),
        ("{}", "unsupported_version"),
        (document(building(), version="V1"), "unsupported_version"),
        (document(version=3), "unsupported_version"),
        (document(version=None, Version="v1"), "unsupported_version"),
        (document(siteModel="None"), "no_mounting_planes"),
        (
            document(building(mountingPlanes=plane(), polygon=None)),
            "no_mounting_planes",
        ),
        (document(building_without_polygon), "missing_building_polygon"),
        (document(building(plane(), polygon=[])), "missing_building_polygon"),
        (document(building(plane()), None), "missing_building_polygon"),
    ]
    contents, expected = zip(*cases)
    assert get_rejection_reasons(spark, *contents) == list(expected)


def test_supported_versions_are_configurable(spark):
    reasons = get_rejection_reasons(
        spark, document(version="v4"), document(), versions=["v4"]
    )
    assert reasons == [None, "unsupported_version"]


def test_duplicate_json_keys_use_last_value(spark):
    text = (
        '{"version": "v9", "installationId": "first", '
        + VALID_JSON[1:-1]
        + ', "id": null}'
    )
    row = parse_documents(make_files_df(spark, text)).first()
    assert (row.reason, row.version, row.installationId, row.id) == (
        None,
        "v2",
        "i1",
        None,
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    mistyped_plane = plane(
        12345678901234567890, area=12.5, centroid="None", penetrations="[]"
    )
    parsed_df = parse_documents(
        make_files_df(
            spark, document(building(mistyped_plane, isPrimaryBuilding="true"))
        )
    )
    columns = (
        "plane_id",
        "area",
        "pitch",
        "centroid_x",
        "penetrations",
        "is_primary_building",
    )
    assert planes(parsed_df, *columns).first() == (
        "12345678901234567890",
        12.5,
        35,
        None,
        None,
        None,
    )


def test_boolean_coordinate_is_parsed_as_null(spark):
    site = document(
        building(plane(centroid={"x": True, "y": 1e-7}, azimuthVector={"x": 1200}))
    )
    parsed_df = parse_documents(make_files_df(spark, site))
    actual = planes(parsed_df, "centroid_x", "centroid_y", "azimuth_vector_x").first()
    assert actual == (None, 1e-7, 1200)


def test_arbitrary_length_integers_preserve_all_digits(spark):
    big_int = int("1" * 39)
    id_fields = {
        "installationId": f'\\"{big_int}, {big_int}',
        "externalSiteModelSourceId": -big_int * 10**20,
    }
    site = document(
        building(plane(big_int, area=0.5, centroid={"x": big_int})),
        id=big_int // 10,
        **id_fields,
    )
    text = json.dumps(site).replace("0.5", f"0.{big_int}")
    parsed_df = parse_documents(make_files_df(spark, text))
    actual = planes(
        parsed_df, "document_id", "installation_id", "source_id", "plane_id"
    ).first()
    assert actual == (str(big_int // 10), *map(str, id_fields.values()), str(big_int))
    assert planes(parsed_df, "area", "centroid_x").first() == pytest.approx(
        (1 / 9, float(big_int))
    )
    assert (
        parse_documents(make_files_df(spark, f"{{{big_int}: 1}}")).first().reason
        == "malformed_json"
    )


def test_require_valid_reports_first_invalid_file(spark):
    require_valid(validate(make_files_df(spark, VALID_JSON)))
    with pytest.raises(
        InvalidDocumentError, match="2 invalid .* 1: unsupported_version .*'v4'"
    ):
        require_valid(
            validate(make_files_df(spark, VALID_JSON, document(version="v4"), "cut"))
        )
