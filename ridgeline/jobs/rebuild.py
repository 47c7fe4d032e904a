"""Rebuild nested site documents from the relational tables, for tools that only read site models.

Child rows are collected into arrays by parent key, bottom-up from the edges, and ordered by their
stored positions. Values stay as normalized in the tables: sentinel values are null and measures are
numeric. The tables omit rings without edges, so an empty interior ring is dropped and any other
such ring is rebuilt empty.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from ridgeline.functions.lists import concat_all, members
from ridgeline.functions.values import is_finite
from ridgeline.jobs import relational
from ridgeline.operators.columns import alias_columns
from ridgeline.runtime.scratch import fresh_folder
from ridgeline.schema import (
    BUILDING_VALUES,
    DOCUMENT_VALUES,
    FIELDS,
    OBSTRUCTION_VALUES,
    PLANE_VALUES,
)
from ridgeline.sources.sinks import write_json_lines
from ridgeline.sources.tables import archive

# Source fields for `label` and `measure` in `list_members`. A member has at most one of each.
_LABEL_FIELDS = (
    "installationId",
    "roofMaterialType",
    "featureName",
    "obstructionId",
    "windingDirection",
)
_MEASURE_FIELDS = ("totalRoofArea", "area", "radius")


def rebuild(spark: SparkSession, model_dir: str, output_dir: str) -> DataFrame:
    """Write a stored model's documents as JSON Lines in overwrite mode and read them back."""
    tables = {
        name: spark.read.parquet(f"{model_dir}/{name}")
        for name in relational.MODEL_KEYS
    }
    return write_json_lines(
        build_nested_documents(tables), output_dir, "rebuiltDocuments"
    )


def build_nested_documents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per document, with its `doc_key` and every field of the document schema."""
    polygons = _build_polygons(tables)

    def nest_table(
        name: str, member: Column, children: DataFrame | None = None
    ) -> DataFrame:
        """Join a table's rows to their rings and `children`, then collect an array per parent."""
        keys = relational.MODEL_KEYS[name]
        rows = _join_children(tables[name], keys.primary, polygons)
        rows = (
            rows if children is None else _join_children(rows, keys.primary, children)
        )
        return _collect_children(
            rows, keys.parent, f"{name.removesuffix('s')}_no", member, name
        )

    def array_or_empty(name: str) -> Column:
        return members(col(name)).alias(name)

    ring = _record(edges=array_or_empty("outline"))
    polygon = _record(exteriorRing=ring, interiorRings=array_or_empty("holes"))
    penetration = _record(
        id="penetration_id", obstructionId="obstruction_id", ring=ring
    )
    plane = _record(
        *PLANE_VALUES, polygon=polygon, penetrations=array_or_empty("penetrations")
    )
    building = _record(
        *BUILDING_VALUES, polygon=polygon, mountingPlanes=array_or_empty("planes")
    )
    obstruction = _record(*OBSTRUCTION_VALUES, ring=ring)
    site = struct(array_or_empty("buildings"), array_or_empty("obstructions"))

    planes = nest_table("planes", plane, nest_table("penetrations", penetration))
    rows = _join_children(
        tables["documents"], "doc_key", nest_table("buildings", building, planes)
    )
    rows = _join_children(rows, "doc_key", nest_table("obstructions", obstruction))
    documents = rows.select(
        "doc_key", _record(*DOCUMENT_VALUES, siteModel=site).alias("document")
    )
    return documents.select("doc_key", "document.*")


def list_members(documents: DataFrame) -> DataFrame:
    """Return a row per document and array element at any depth, with its path and main values."""
    entries = _flatten_member(struct("*"), documents.schema, lit(""), "")
    return documents.select("doc_key", inline(entries))


def rebuild_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive as relational tables, rebuild its documents, and list their members."""
    model_dir = fresh_folder(spark, "model")
    relational.write_model(archive(spark, data_dir), model_dir)
    return list_members(rebuild(spark, model_dir, model_dir))


def _build_polygons(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exterior ring's edges (`outline`) and the interior rings (`holes`) per `owner`."""
    edge = _record(id="edge_id", start=struct("x", "y"))
    edges = _collect_children(tables["edges"], "ring_key", "edge_no", edge, "edges")
    rings = _join_children(tables["rings"], "ring_key", edges)
    ring_struct = _record(
        ring_no="ring_no", windingDirection="winding_direction", edges="edges"
    )

    def filter_rings(interior: bool) -> Column:
        return F.filter("rings", lambda ring: (ring["ring_no"] > 0) == interior)

    return _collect_children(
        rings, "parent_key", "ring_no", ring_struct, "rings"
    ).select(
        "owner",
        get(filter_rings(interior=False), 0)["edges"].alias("outline"),
        transform(
            filter_rings(interior=True), lambda hole: hole.dropFields("ring_no")
        ).alias("holes"),
    )


def _collect_children(
    rows: DataFrame, parent_key: str, order_by: str, member: Column, name: str
) -> DataFrame:
    """Collect members into an ordered array per `owner`, never longer than the source array."""
    indexed_members = collect_list(struct(order_by, member.alias("member")))
    grouped = rows.groupBy(col(parent_key).alias("owner"))
    return grouped.agg(sort_array(indexed_members)["member"].alias(name))


def _join_children(parents: DataFrame, join_key: str, children: DataFrame) -> DataFrame:
    return parents.join(
        children.withColumnRenamed("owner", join_key).hint("merge"), join_key, "left"
    )


def _record(*field_names: str, **extra_fields: Column | str) -> Column:
    """Build a struct with the named fields at their document paths, followed by `extra_fields`."""
    tree: dict = {}
    for name in field_names:
        *parent_path, key = FIELDS[name].path.split(".")
        node = tree
        for segment in parent_path:
            node = node.setdefault(segment, {})
        node[key] = name

    def build_struct(node: dict) -> Column:
        fields = {
            key: build_struct(child) if isinstance(child, dict) else child
            for key, child in node.items()
        }
        return struct(*alias_columns(**fields))

    return build_struct(tree | extra_fields)


def _flatten_member(
    member: Column, member_type: StructType, path: Column, separator: str = "."
) -> Column:
    """Return an array with an entry for the member, followed by entries for its descendants."""

    def get_first_field(names: tuple[str, ...], data_type: str) -> Column:
        matching_fields = (member[name] for name in names if name in member_type.names)
        return next(matching_fields, lit(None).cast(data_type))

    def get_coordinate(axis: str) -> Column:
        value = get_first_field(("start",), "struct<x: double, y: double>")[axis]
        return when(is_finite(value), value)

    entry_fields = alias_columns(
        member_path=path,
        member_id=get_first_field(("id",), "string"),
        label=get_first_field(_LABEL_FIELDS, "string"),
        measure=get_first_field(_MEASURE_FIELDS, "double"),
        x=get_coordinate("x"),
        y=get_coordinate("y"),
    )
    return concat(
        array(struct(*entry_fields)),
        *_flatten_nested_arrays(member, member_type, path, separator),
    )


def _flatten_nested_arrays(
    value: Column, value_type: StructType, path: Column, prefix: str
) -> list[Column]:
    def flatten_array(name: str, member_type: StructType) -> Column:
        def flatten_element(member: Column, index: Column) -> Column:
            member_path = concat(
                path, lit(f"{prefix}{name.lower()}["), index + 1, lit("]")
            )
            return _flatten_member(member, member_type, member_path)

        return concat_all(transform(value[name], flatten_element))

    entry_arrays = []
    for field in value_type:
        if isinstance(field.dataType, ArrayType):
            entry_arrays.append(flatten_array(field.name, field.dataType.elementType))
        elif isinstance(field.dataType, StructType):
            nested_prefix = f"{prefix}{field.name.lower()}."
            entry_arrays += _flatten_nested_arrays(
                value[field.name], field.dataType, path, nested_prefix
            )
    return entry_arrays
