"""The wide tables of parsed files with the fields that senders have added, however many those are.

An added field is known by its JSON Pointer, without list positions. Objects are opened at any width
and depth, lists stay whole as JSON, and every value is text, so that a field whose type varies
loses nothing. A record gathers its added fields into one map before it fans out, and a catalog
table says which column each of them has. No plan depends on what the catalog holds.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructType,
)

from ridgeline.functions.values import NULL_MARKERS
from ridgeline.operators.columns import (
    deduplicate_names,
    alias_columns,
    project,
    quoted,
    union_by_name,
)
from ridgeline.operators.nested import flat_name
from ridgeline.plans import wide
from ridgeline.schema import (
    BUILDING_VALUES,
    DOCUMENT_SCHEMA,
    prune_to_parts,
    resolve_part_path,
    struct_of,
)
from ridgeline.sources import discovery, exact

ADDED_FIELDS = "added_fields"

# The parts of the site model that each table is made from.
PARTS = {
    "mountingPlanes": (*BUILDING_VALUES, "building_planes"),
    "obstructions": ("site_obstructions",),
    "buildingPolygon": ("building_outline",),
}


class _RecordSpec(NamedTuple):
    """A list whose members' fields become columns of a table."""

    table: str
    steps: list[str]
    prefix: str | None = None
    """What their names start with, if that is not the path."""
    missing: Sequence[str] = ("",)
    """The texts that leave a field unfilled."""


# Lists come before those that they lie in, so that the first match of a path is its own list.
_RECORD_SPECS = (
    _RecordSpec("mountingPlanes", resolve_part_path("outline")),
    _RecordSpec("mountingPlanes", resolve_part_path("holes.edges")),
    _RecordSpec("mountingPlanes", resolve_part_path("penetrations.ring.edges")),
    _RecordSpec(
        "mountingPlanes", resolve_part_path("building_planes"), missing=NULL_MARKERS
    ),
    _RecordSpec(
        "obstructions", resolve_part_path("ring"), prefix=wide.OBSTRUCTION_EDGE
    ),
    _RecordSpec(
        "obstructions", resolve_part_path("site_obstructions"), missing=NULL_MARKERS
    ),
    _RecordSpec("buildingPolygon", resolve_part_path("building_outline")),
)
_RECORD_SPECS_BY_POINTER = {
    exact.to_json_pointer(records.steps): records for records in _RECORD_SPECS
}
_DECLARED_COLUMNS = {
    "mountingPlanes": list(wide.SHORT_PLANE_NAMES.values()),
    "obstructions": list(wide.SHORT_OBSTRUCTION_NAMES.values()),
    "buildingPolygon": list(wide.SHORT_OUTLINE_NAMES.values()),
}

# Where a record keeps its added fields, and a document their shape. No listed name has this sign.
_GATHERED, _SHAPE = "#", "#shape"

_TEXT = StringType()
_FIELD_MAP_TYPE = MapType(_TEXT, _TEXT)
_CATALOG_ENTRY_SCHEMA = struct_of(
    table_name=_TEXT, field_path=_TEXT, column_name=_TEXT, position=IntegerType()
)


def declared_schema(tables: Sequence[str]) -> StructType:
    """The part of a document that the tables are made from."""
    return prune_to_parts(
        DOCUMENT_SCHEMA, [part for table in tables for part in PARTS[table]]
    )


def sparse_schema(tables: Sequence[str]) -> StructType:
    """`listed_schema` with room for what a `gatherer` finds."""

    def with_room(declared: DataType, pointer: str) -> DataType:
        if isinstance(declared, ArrayType):
            return ArrayType(with_room(declared.elementType, pointer))
        if not isinstance(declared, StructType):
            return declared
        fields = {
            f.name: with_room(f.dataType, f"{pointer}/{f.name}") for f in declared
        }
        return struct_of(
            **fields,
            **(
                {_GATHERED: _FIELD_MAP_TYPE}
                if pointer in _RECORD_SPECS_BY_POINTER
                else {}
            ),
        )

    return with_room(declared_schema(tables), "").add(_SHAPE, _TEXT)


def make_added_field_collector(
    tables: Sequence[str], keep_whole: Collection[str] = ()
) -> Callable[[dict], None]:
    """For `parse_documents`: give each record its filled added fields, and the document a shape.

    An added object whose pointer is in `keep_whole` is one field, given as JSON.
    """
    outline = _schema_template(DOCUMENT_SCHEMA)
    closed = frozenset(keep_whole)
    wanted = {
        pointer: own
        for pointer, own in _RECORD_SPECS_BY_POINTER.items()
        if own.table in tables
    }

    def gather(document: dict) -> None:
        present, absent, empty = {}, set(), set()
        for pointer, records in wanted.items():
            found, listed = _members_at(document, outline, records.steps)
            for record in found:
                filled = {}
                for place, value in _undeclared_leaves(record, listed, pointer, closed):
                    if value is None or value in records.missing:
                        absent.add(place)
                    elif value == {} and place not in closed:
                        empty.add(place)
                    else:
                        filled[place] = exact.as_text(value)
                record[_GATHERED] = filled or None
                present |= filled
        kinds = {
            discovery.TEXT: present,
            discovery.ABSENT: absent,
            discovery.EMPTY_OBJECT: empty,
        }
        document[_SHAPE] = discovery.build_schema_signature(kinds)

    return gather


def with_empty_signature(documents: DataFrame) -> DataFrame:
    """Documents of the `listed_schema`, marked as adding nothing."""
    return documents.withColumn(_SHAPE, lit(None).cast(_TEXT))


def most_added() -> Column:
    """An aggregate: the most added fields that one document has, and so one of its rows."""
    return coalesce(F.max(discovery.leaf_count(_SHAPE)), lit(0))


def sparse_table(
    documents: DataFrame, table: str, keep: Sequence[str] = ()
) -> DataFrame:
    """One of `wide.TABLES`, followed by `ADDED`: each row's filled added fields by pointer."""
    rows = wide.TABLES[table](documents, keep)
    listed = {
        name: quoted(name) for name in rows.columns if not name.endswith(_GATHERED)
    }
    maps = [
        f"coalesce({quoted(name)}, map())"
        for name in rows.columns
        if name not in listed
    ]
    return project(
        rows,
        {**listed, ADDED_FIELDS: f"map_concat({', '.join(maps)})::map<string, string>"},
    )


def find_new_catalog_entries(
    documents: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """The catalog rows for the fields that the documents add, and that `catalog` does not have yet.

    A row has `table_name`, `field_path`, a `column_name` that no other column of that table has in
    any case, and the `position` of that column among the added ones. A table's names are its CSV
    header, which every file repeats, so one task gives them out.
    """
    places = discovery.places_in(documents, _SHAPE).withColumn(
        "taken", lit(None).cast(_TEXT)
    )
    if catalog is not None:
        known = alias_columns(
            pointer="field_path", kind=lit(discovery.TEXT), taken="column_name"
        )
        places = union_by_name([places, catalog.select(*known)])
    cases = (
        f"WHEN startswith(pointer, '{at}/') THEN '{r.table}'"
        for at, r in _RECORD_SPECS_BY_POINTER.items()
    )
    by_table = places.withColumn("table", expr(f"CASE {' '.join(cases)} END")).groupBy(
        "table"
    )
    return by_table.applyInArrow(_assign_column_names, _CATALOG_ENTRY_SCHEMA)


def get_catalog_entries(catalog: DataFrame, table: str) -> DataFrame:
    """A table's rows of the catalog."""
    return catalog.where(col("table_name") == table)


def _schema_template(declared: DataType) -> dict | list | None:
    """A type in the form of its values, which is quicker to consult: dicts, lists of one, None."""
    if isinstance(declared, StructType):
        return {field.name: _schema_template(field.dataType) for field in declared}
    return (
        [_schema_template(declared.elementType)]
        if isinstance(declared, ArrayType)
        else None
    )


def _members_at(
    document: dict, listed: dict, steps: Sequence[str]
) -> tuple[list[dict], dict]:
    """The objects at a listed path, and their outline. A value of the wrong type leads nowhere."""
    owners = [document]
    for step in steps:
        values, listed = [owner.get(step) for owner in owners], listed[step]
        if isinstance(listed, list):
            values, listed = [
                m for value in values for m in exact.members(value)
            ], listed[0]
        owners = [value for value in values if isinstance(value, dict)]
    return owners, listed


def _undeclared_leaves(
    owner: dict, listed: dict, pointer: str, closed: Collection[str]
) -> Iterator[tuple[str, object]]:
    """The leaves under the unlisted keys of an object, and of the listed objects within it."""
    for key, value in owner.items():
        if key not in listed:
            yield from exact.iter_leaves(
                value, pointer + exact.to_json_pointer([key]), closed
            )
        elif type(value) is type(listed[key]) is dict:
            yield from _undeclared_leaves(
                value, listed[key], f"{pointer}/{key}", closed
            )


def _assign_column_names(places: pa.Table) -> pa.Table:
    pointers, kinds, taken = (
        places[name].to_pylist() for name in ("pointer", "kind", "taken")
    )
    table = places["table"][0].as_py()
    known = {
        pointer: name for pointer, name in zip(pointers, taken) if name is not None
    }
    found = (leaf.steps for leaf in discovery.resolve_leaf_fields(zip(pointers, kinds)))
    new = [steps for steps in found if exact.to_json_pointer(steps) not in known]
    reserved = [*_DECLARED_COLUMNS[table], *known.values()]
    names = deduplicate_names([*reserved, *map(_default_column_name, new)])[
        len(reserved) :
    ]
    entries = [
        (table, exact.to_json_pointer(steps), name, position)
        for position, (steps, name) in enumerate(zip(new, names), len(known))
    ]
    return pa.table(
        pa.RecordBatch.from_struct_array(
            pa.array(entries, to_arrow_type(_CATALOG_ENTRY_SCHEMA))
        )
    )


def _default_column_name(steps: tuple[str, ...]) -> str:
    """The name that an added field's column has unless that is taken."""
    records = next(
        own for own in _RECORD_SPECS if list(steps[: len(own.steps)]) == own.steps
    )
    return flat_name(
        [records.prefix or flat_name(records.steps), *steps[len(records.steps) :]]
    )
