"""Flatten and profile site files without a declared schema, so unexpected fields are captured."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, MapType, StringType

from ridgeline.functions import variants
from ridgeline.functions.values import NULL_MARKERS
from ridgeline.operators.columns import (
    deduplicate_names,
    evaluate_once,
    create_literal_df,
    alias_columns,
)
from ridgeline.operators.nested import (
    FieldPath,
    explode_with_position,
    flat_name,
    split_field_path,
)
from ridgeline.operators.sparse import SparseField, expand_map_column
from ridgeline.runtime.scratch import fresh_folder, stage_to_parquet
from ridgeline.schema import BUILDINGS, struct_of
from ridgeline.sources import discovery, exact
from ridgeline.sources.parsing import may_exceed_limits, parse_json
from ridgeline.sources.tables import read_input_files

_TEXT = StringType()
_SPARSE_RECORD_SCHEMA = struct_of(fields=MapType(_TEXT, _TEXT), shape=_TEXT)
_RECORD_COLUMN_SCHEMA = struct_of(
    position=IntegerType(),
    column_name=_TEXT,
    data_type=_TEXT,
    pointer=_TEXT,
    field_path=_TEXT,
    missing=ArrayType(_TEXT),
)
_PLANE_FIELD_SCHEMA = struct_of(
    building_no=IntegerType(),
    plane_no=IntegerType(),
    field_path=_TEXT,
    json_type=_TEXT,
    text_value=_TEXT,
    number_value=DoubleType(),
)


class RecordPaths:
    """A record path and its ancestor field paths, used to extract records and infer columns."""

    def __init__(self, record_path: FieldPath, ancestors: Sequence[FieldPath] = ()):
        self._paths = [split_field_path(path) for path in (record_path, *ancestors)]

    def sparse_rows(self, files: DataFrame) -> DataFrame:
        """Return each record's `file_name`, `fields` (string map) and `shape` (schema signature)."""
        extract_records = partial(_extract_sparse_records, self._paths)
        records = exact.map_json_objects(
            col("content"), extract_records, ArrayType(_SPARSE_RECORD_SCHEMA)
        )
        return files.select("file_name", inline(records))

    def fields(self, pointer_kinds: Iterable[tuple[str, str]]) -> list[SparseField]:
        """Infer columns from (pointer, kind) pairs. A path with no leaves gets an empty column."""
        leaves, fields = discovery.resolve_leaf_fields(pointer_kinds), []
        for path_index, path in enumerate(self._paths):
            path_fields = [
                _leaf_to_sparse_field(leaf, path)
                for leaf in leaves
                if leaf.steps[0] == str(path_index)
            ]
            fields += path_fields or [SparseField(f"/{path_index}", flat_name(path))]
        names = deduplicate_names(["file_name", *(field.name for field in fields)])
        return [field._replace(name=name) for field, name in zip(fields, names[1:])]

    def catalog(self, rows: DataFrame) -> DataFrame:
        """Build the column catalog for the output of `sparse_rows`, in a single task.

        Each entry has a column's `position`, `column_name` and `data_type`, its JSON `pointer` in
        the source file, its map key (`field_path`), and the strings treated as null (`missing`).
        """
        roots = [
            (f"/{path_index}", discovery.ABSENT)
            for path_index in range(len(self._paths))
        ]
        roots_df = create_literal_df(
            rows.sparkSession, roots, "pointer string, kind string"
        )
        pointer_kinds = discovery.places_in(rows, "shape").union(roots_df)
        return pointer_kinds.repartition(1).mapInArrow(
            self._entries, _RECORD_COLUMN_SCHEMA
        )

    def _entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pointer_kinds = (
            pair for batch in batches for pair in zip(*batch.to_pydict().values())
        )
        entries = []
        for position, (key, name, data_type, null_markers) in enumerate(
            self.fields(pointer_kinds)
        ):
            path_index, *segments = exact.parse_json_pointer(key)
            pointer = exact.to_json_pointer([*self._paths[int(path_index)], *segments])
            entries.append(
                (position, name, data_type.simpleString(), pointer, key, null_markers)
            )
        yield pa.RecordBatch.from_struct_array(
            pa.array(entries, to_arrow_type(_RECORD_COLUMN_SCHEMA))
        )


def flatten_files(
    files: DataFrame, record_path: FieldPath, ancestors: Sequence[FieldPath] = ()
) -> DataFrame:
    """Flatten the files to one row per record at `record_path`, inferring the schema.

    Along the path, arrays are exploded, objects count as one element, and other values are skipped.
    The columns are `file_name`, the records' leaf fields named by full path, and the `ancestors`;
    arrays are serialised as JSON. A column is typed if all its values, ignoring null markers, are
    booleans or are numbers that fit the type. In other columns, numbers keep their original text.
    Keys are case-sensitive. Files that are not a single JSON object produce no rows.
    """
    paths = RecordPaths(record_path, ancestors)
    rows = stage_to_parquet(
        paths.sparse_rows(files), fresh_folder(files.sparkSession, "records")
    )
    fields = paths.fields(discovery.places_in(rows, "shape").collect())
    return expand_map_column(rows.drop("shape"), "fields", fields)


def list_plane_fields(files: DataFrame) -> DataFrame:
    """Return one row per plane leaf field, flattening objects and reporting arrays by length."""
    fallback_content = when(may_exceed_limits(), col("content"))
    fallback_fields = exact.map_json_objects(
        fallback_content, _extract_plane_fields, ArrayType(_PLANE_FIELD_SCHEMA)
    )
    buildings_schema = "array<struct<mountingPlanes: array<variant>>>"
    buildings = try_variant_get("json", f"$.{BUILDINGS}", buildings_schema)
    rows = evaluate_once(parse_json(files), reread=fallback_fields)
    rows = explode_with_position(rows, buildings, "building", outer=True)
    rows = explode_with_position(rows, "building.mountingPlanes", "plane", outer=True)

    def describe_leaf(leaf: Column) -> Column:
        value = leaf["value"]
        json_type = leaf["json_type"]
        number = when(json_type == "number", value.try_cast("double")).when(
            json_type == "array", size(value.try_cast("array<struct<>>"))
        )
        fields = alias_columns(
            field_path=leaf["path"],
            json_type=json_type,
            text_value=when(
                json_type.isin("string", "boolean"), value.try_cast("string")
            ),
            number_value=number,
        )
        return struct("building_no", "plane_no", *fields)

    variant_fields = transform(variants.descendants(col("plane")), describe_leaf)
    values = rows.select("file_name", inline(coalesce("reread", variant_fields)))
    return values.where(~col("json_type").isin("object", "null"))


def profile_paths(files: DataFrame) -> DataFrame:
    """Return value count, file count and first landing time per version, path and JSON type.

    Each task pre-aggregates its own files, so only a few rows per path are shuffled.
    """
    count_schema = struct_of(
        version=_TEXT, path=_TEXT, json_type=_TEXT, values=IntegerType()
    )
    counts = exact.map_json_objects(
        col("content"), _count_paths, ArrayType(count_schema)
    )
    aggregations = alias_columns(
        occurrences=F.sum("values"),
        files=count("*"),
        first_landed_at=F.min("landed_at"),
    )
    path_counts = files.select("landed_at", inline(counts))
    return path_counts.groupBy("version", "path", "json_type").agg(*aggregations)


def flatten_any_record_path(
    spark: SparkSession,
    data_dir: str,
    record_path: FieldPath = "siteModel.buildings.mountingPlanes",
    ancestors: Sequence[FieldPath] = (
        "id",
        "version",
        "siteModel.buildings.isPrimaryBuilding",
    ),
) -> DataFrame:
    """Flatten a record path of the input files to a wide table, with remaining arrays as JSON."""
    return flatten_files(read_input_files(spark, data_dir), record_path, ancestors)


def flatten_plane_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every plane's fields in the input files, including those not in the declared schema."""
    return list_plane_fields(read_input_files(spark, data_dir))


def json_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed schema of the input files for each version."""
    return profile_paths(read_input_files(spark, data_dir))


def _extract_sparse_records(paths: Sequence[list[str]], document: dict) -> list[dict]:
    """Extract the records at the first path, prefixing each leaf's pointer with its path index."""
    records = []
    for values in _records_with_ancestors(document, dict(enumerate(paths))):
        fields, pointers_by_kind = {}, defaultdict(list)
        for path_index, subtree in values.items():
            for pointer, value in exact.iter_leaves(subtree, f"/{path_index}"):
                pointers_by_kind[discovery.infer_leaf_kind(value)].append(pointer)
                fields[pointer] = None if type(value) is dict else exact.as_text(value)
        records.append(
            {
                "fields": fields,
                "shape": discovery.build_schema_signature(pointers_by_kind),
            }
        )
    return records


def _records_with_ancestors(
    node: object, paths: dict[int, list[str]]
) -> Iterator[dict]:
    """Yield all paths' values per record at path 0, resolving each path where it diverges."""
    remaining_paths = {
        i: p[1:] for i, p in paths.items() if p[:1] == paths[0][:1] and len(p) > bool(i)
    }
    resolved = {
        i: exact.value_at(node, path)
        for i, path in paths.items()
        if i not in remaining_paths
    }
    if not remaining_paths:
        yield resolved
        return
    child = exact.value_at(node, paths[0][:1])
    for element in [child] if isinstance(child, dict) else exact.members(child):
        yield from (
            resolved | nested
            for nested in _records_with_ancestors(element, remaining_paths)
        )


def _leaf_to_sparse_field(
    leaf: discovery.LeafField, path: Sequence[str]
) -> SparseField:
    name = flat_name([*path, *leaf.steps[1:]])
    data_type = leaf.narrowest_type()
    null_markers = () if data_type == _TEXT else NULL_MARKERS
    return SparseField(exact.to_json_pointer(leaf.steps), name, data_type, null_markers)


def _extract_plane_fields(document: dict) -> list[tuple]:
    """Build the `list_plane_fields` rows in Python for a file that exceeds the variant limits."""

    def describe_leaf(pointer: str, value: object) -> tuple:
        json_type = exact.JSON_TYPES[type(value)]
        text = exact.as_text(value) if json_type in ("string", "boolean") else None
        number = (
            float(value)
            if json_type == "number"
            else len(value) if json_type == "array" else None
        )
        return ".".join(exact.parse_json_pointer(pointer)), json_type, text, number

    buildings = exact.members(exact.value_at(document, split_field_path(BUILDINGS)))
    planes_by_building = (
        exact.members(exact.value_at(building, ["mountingPlanes"]))
        for building in buildings
    )
    return [
        (building_no, plane_no, *describe_leaf(pointer, value))
        for building_no, planes in enumerate(planes_by_building, 1)
        for plane_no, plane in enumerate(planes, 1)
        for pointer, value in exact.iter_leaves(plane)
        if pointer
    ]


def _count_paths(document: dict) -> list[tuple[str | None, str, str, int]]:
    """Return (version, path, JSON type, value count) tuples, visiting each path once."""
    counts, stack = Counter(), [("", [document])]
    while stack:
        path, values = stack.pop()
        children_by_segment = defaultdict(list)
        for value in values:
            counts[path, type(value)] += 1
            if isinstance(value, dict):
                for key, child in value.items():
                    children_by_segment[f".{key}"].append(child)
            elif isinstance(value, list):
                children_by_segment["[]"] += value
        stack += [
            (path + segment, children)
            for segment, children in children_by_segment.items()
        ]
    version = document["version"] if type(document.get("version")) is str else None
    return [
        (version, p[1:], exact.JSON_TYPES[value_type], n)
        for (p, value_type), n in counts.items()
        if p
    ]
