"""Variant helpers for schemaless JSON. Keys are case-sensitive and may contain any character."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    create_map,
    element_at,
    flatten,
    lit,
    map_entries,
    schema_of_variant,
    struct,
    transform,
    when,
)

from ridgeline.functions.lists import flat_map, is_non_empty, members

# F.aggregate cannot exit early and copies its accumulator on every iteration, so levels are
# expanded in stages of increasing size. Together they exceed the JSON parser's 1,000-level limit.
_LEVELS_PER_STAGE = (4, 9, 50, 1000)


def json_type(value: Column) -> Column:
    """Return the JSON type: "object", "array", "string", "number", "boolean" or "null"."""
    scalar_types = create_map(
        *map(lit, ("STRING", "string", "BOOLEAN", "boolean", "VOID", "null"))
    )
    # Casting to an empty struct avoids reading the object's fields.
    return (
        when(value.try_cast("struct<>").isNotNull(), "object")
        .when(value.try_cast("array<struct<>>").isNotNull(), "array")
        .otherwise(coalesce(scalar_types[schema_of_variant(value)], lit("number")))
    )


def descendants(root: Column) -> Column:
    """Return all values nested in an object as structs of dotted `path`, `json_type` and `value`.

    Objects are traversed breadth-first to any depth within the row. Arrays are not expanded.
    """

    def extract_fields(value: Column, *prefix: Column) -> Column:
        def build_field(entry: Column) -> Column:
            path = concat(*prefix, entry["key"])
            child = entry["value"]
            child_type = json_type(child)
            return struct(
                path.alias("path"), child_type.alias("json_type"), child.alias("value")
            )

        return transform(
            map_entries(value.try_cast("map<string, variant>")), build_field
        )

    def get_children(parent: Column) -> Column:
        return extract_fields(parent["value"], parent["path"], lit("."))

    def expand_unless_done(levels: Column, expanded: Column) -> Column:
        return when(is_non_empty(element_at(levels, -1)), expanded).otherwise(levels)

    def expand_level(levels: Column, _: Column) -> Column:
        next_level = flat_map(element_at(levels, -1), get_children)
        return expand_unless_done(levels, concat(levels, array(next_level)))

    def expand_stage(levels: Column, num_levels: Column) -> Column:
        return expand_unless_done(
            levels,
            aggregate(array_repeat(num_levels, num_levels), levels, expand_level),
        )

    return flatten(
        aggregate(
            lit(list(_LEVELS_PER_STAGE)),
            array(members(extract_fields(root))),
            expand_stage,
        )
    )
