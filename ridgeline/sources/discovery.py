"""Schema discovery for site files of any width and nesting depth.

Spark's schema inference is unsuitable here: a single "None" in place of an array turns that array
and its nested fields into a string for every file. Instead, each document or record carries a
schema signature, a string encoding the kind and JSON Pointer of each leaf. Producers send few
distinct signatures, so each one is parsed only once.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, size, split
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StringType

from ridgeline.functions.values import NULL_MARKERS
from ridgeline.operators.columns import project, quoted
from ridgeline.sources import exact

# Cannot occur in a JSON Pointer, where a tilde is always followed by a digit.
_SEPARATOR = "~,"

# ABSENT and EMPTY_OBJECT mark leaves with no value. TEXT covers any value not listed in _TYPES.
ABSENT = "absent"
EMPTY_OBJECT = "empty object"
TEXT = "text"

# Each Spark type and the leaf kinds it can represent losslessly.
_TYPES = (
    (BooleanType(), {"boolean"}),
    (LongType(), {"integer", "large integer"}),
    (DoubleType(), {"integer", "fraction"}),
)
_DOUBLE_DIGITS = 17


class LeafField(NamedTuple):
    """A discovered leaf field that needs its own column."""

    steps: tuple[str, ...]
    kinds: frozenset[str]
    """The value kinds observed at this path, excluding nulls, null markers and objects."""

    def narrowest_type(self) -> DataType:
        """Return the narrowest type that fits all observed values, falling back to string."""
        candidates = (
            dtype for dtype, allowed in _TYPES if self.kinds and self.kinds <= allowed
        )
        return next(candidates, StringType())


def infer_leaf_kind(value: object) -> str:
    """Classify a value from `exact.iter_leaves` for use in a schema signature."""
    if isinstance(value, exact.RawToken):
        return _infer_number_kind(value)
    if value is None or value in NULL_MARKERS:
        return ABSENT
    return (
        "boolean" if isinstance(value, bool) else EMPTY_OBJECT if value == {} else TEXT
    )


def build_schema_signature(pointers: Mapping[str, Iterable[str]]) -> str:
    """Build an order-independent schema signature from the distinct pointers of each leaf kind."""
    kinds = sorted(pointers)
    return "".join(
        (_SEPARATOR + kind).join(["", *sorted(pointers[kind])]) for kind in kinds
    )


def leaf_count(shape: str) -> Column:
    """Count the leaves in each schema signature in the column named by `shape`."""
    return size(split(quoted(shape), _SEPARATOR)) - 1


def places_in(rows: DataFrame, shape: str) -> DataFrame:
    """Return the distinct (`pointer`, `kind`) pairs in a column of schema signatures.

    Signatures are deduplicated before the shuffle, and only the distinct ones are exploded.
    """
    entry = explode(split(quoted(shape), _SEPARATOR)).alias("place")
    entries_df = (
        rows.select(quoted(shape))
        .distinct()
        .select(entry)
        .filter("place <> ''")
        .distinct()
    )
    pointer_expr = "substr(place, instr(place, '/'))"
    kind_expr = "substring_index(place, '/', 1)"
    return project(entries_df, {"pointer": pointer_expr, "kind": kind_expr})


def resolve_leaf_fields(places: Iterable[tuple[str, str]]) -> list[LeafField]:
    """Resolve the (pointer, kind) pairs from `places_in` into leaf fields, sorted by path.

    A null or null marker gets no column if other records have an object at the same path, since it
    only represents the missing object.
    """
    kinds_by_path = defaultdict(set)
    for pointer, kind in places:
        kinds_by_path[exact.parse_json_pointer(pointer)].add(kind)
    sorted_paths = sorted(kinds_by_path)
    leaf_fields = []
    for path, next_path in zip(sorted_paths, [*sorted_paths[1:], ()]):
        is_object = (
            EMPTY_OBJECT in kinds_by_path[path] or next_path[: len(path)] == path
        )
        value_kinds = frozenset(kinds_by_path[path] - {ABSENT, EMPTY_OBJECT})
        if value_kinds or not is_object:
            leaf_fields.append(LeafField(path, value_kinds))
    return leaf_fields


def _infer_number_kind(token: str) -> str:
    """Classify a numeric token, preserving it as text if it fits neither a long nor a double."""
    magnitude = abs(float(token))
    if token.lstrip("-").isdigit():
        if magnitude < 2**53:
            return "integer"
        return (
            "large integer"
            if magnitude <= 2**63 and -(2**63) <= int(token) < 2**63
            else TEXT
        )
    digits = token.lower().partition("e")[0].replace(".", "").strip("-0")
    in_range = not digits or sys.float_info.min <= magnitude <= sys.float_info.max
    return "fraction" if in_range and len(digits) <= _DOUBLE_DIGITS else TEXT
