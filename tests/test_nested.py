"""Unnesting and column operators, tested on generic data unrelated to roof models."""

import pyarrow as pa
import pytest

from ridgeline.operators.columns import (
    add_prefix,
    deduplicate_names,
    replace_sentinels_with_null,
    union_by_name,
)
from ridgeline.operators.joins import natural_left_join
from ridgeline.operators.nested import (
    flatten_child_records,
    explode_with_position,
    flatten_records,
    flatten_structs,
)
from tests.compare import to_sorted_tuples

TOWNS = [
    {
        "name": "A",
        "info": {"zone": 1},
        "streets": [
            {"name": "High", "houses": [{"door": {"colour": "red"}, "no": 1}, None]},
            {"name": "Low", "houses": []},
        ],
    },
    {"name": None, "info": None, "streets": [{"name": "Lost", "houses": [{"no": 9}]}]},
    {"name": "C", "info": None, "streets": None},
]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def test_flatten_records_includes_ancestor_fields_from_every_level(frame):
    ancestors = ["name", "info.zone", "streets.name", "streets.absent"]
    df = flatten_records(frame(*TOWNS), "streets.houses", ancestors)
    assert df.columns == [
        "streets_houses_door_colour",
        "streets_houses_no",
        "name",
        "info_zone",
        "streets_name",
        "streets_absent",
    ]
    assert to_sorted_tuples(df) == [
        ("red", 1, "A", 1, "High", None),
        (None, 9, None, None, "Lost", None),
        (None, None, "A", 1, "High", None),
    ]


def test_flatten_records_supports_scalars_and_nested_arrays(frame):
    assert to_sorted_tuples(
        flatten_records(frame({"grid": [[1, 2], [3]]}), "grid")
    ) == [(1,), (2,), (3,)]


def test_flatten_records_reports_unknown_path_in_error(frame):
    with pytest.raises(ValueError, match="streets.flats"):
        flatten_records(frame(*TOWNS), "streets.flats")


def test_flatten_records_rejects_ancestor_outside_record_path(frame):
    with pytest.raises(ValueError, match="not above"):
        flatten_records(frame(*TOWNS), "info", ["streets.name"])


def test_flatten_child_records_drops_rows_with_null_parent_key(frame):
    df = flatten_child_records(
        frame(*TOWNS), ["name"], "streets.houses", prefix="house"
    )
    assert to_sorted_tuples(df.select("name", "house_no")) == [("A", 1), ("A", None)]


def test_outer_explode_keeps_rows_with_empty_or_null_arrays(frame):
    df = frame({"k": 1, "v": ["a", None]}, {"k": 2, "v": []}, {"k": 3, "v": None})
    exploded_df = explode_with_position(df, "v", "item", outer=True).drop("v")
    assert to_sorted_tuples(exploded_df) == [
        (1, 1, "a"),
        (1, 2, None),
        (2, None, None),
        (3, None, None),
    ]


def test_flatten_structs_preserves_arrays_and_special_characters_in_names(frame):
    flat_df = flatten_structs(frame({"a": {"b.c": {"`": 1}, "list": [1, 2]}}))
    assert flat_df.first().asDict() == {"a_b.c_`": 1, "a_list": [1, 2]}


def test_flatten_structs_rejects_name_collisions_unless_renamed(frame):
    df = frame({"centroid": {"x": 1}, "centroid_x": 2})
    with pytest.raises(ValueError, match="centroid.x, centroid_x"):
        flatten_structs(df)
    assert flatten_structs(df, rename_clashes=True).columns == [
        "centroid_x",
        "centroid_x_2",
    ]


def test_deduplicate_names_skips_suffixes_already_in_use():
    assert deduplicate_names(["id", "ID", "id_2", "id"]) == [
        "id",
        "ID_3",
        "id_2",
        "id_4",
    ]


def test_sentinels_are_nulled_only_in_top_level_string_columns(frame):
    df = frame({"a": "None", "kept": "None", "n": 0, "inner": ["None"]})
    assert tuple(replace_sentinels_with_null(df, keep=["kept"]).first()) == (
        None,
        "None",
        0,
        ["None"],
    )


def test_union_by_name_aligns_columns_and_keeps_duplicates(frame):
    first = frame({"a": 1, "b": 2})
    second = frame({"c": 3, "a": 1})
    assert to_sorted_tuples(union_by_name([first, second, first])) == [
        (1, 2, None),
        (1, 2, None),
        (1, None, 3),
    ]


def test_natural_join_uses_all_shared_columns_and_never_matches_null_keys(frame):
    parents_df = frame(
        {"doc": 1, "id": "p"}, {"doc": 2, "id": "p"}, {"doc": 1, "id": None}
    )
    children_df = frame({"doc": 1, "id": "p", "v": 5}, {"doc": 1, "id": None, "v": 6})
    assert to_sorted_tuples(natural_left_join(parents_df, children_df)) == [
        (1, "p", 5),
        (1, None, None),
        (2, "p", None),
    ]
    with pytest.raises(ValueError, match="no column in common"):
        natural_left_join(parents_df, add_prefix(children_df, "child_"))
