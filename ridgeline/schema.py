"""Nested schema of the site document and the column aliases for its fields."""

from collections.abc import Iterable, Sequence
from enum import Enum
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)


def struct_of(**fields: DataType) -> StructType:
    """Build a StructType whose fields are all nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Measures are declared as strings because producers put null markers and free text in them.
_TEXT = StringType()
_POINT = struct_of(x=DoubleType(), y=DoubleType())
_EDGES = ArrayType(struct_of(id=_TEXT, start=_POINT))
_RING = struct_of(edges=_EDGES)
_POLYGON = struct_of(
    exteriorRing=_RING,
    interiorRings=ArrayType(struct_of(windingDirection=_TEXT, edges=_EDGES)),
)
_PLANE = struct_of(
    id=_TEXT,
    area=_TEXT,
    pitchAngle=_TEXT,
    azimuthAngle=_TEXT,
    azimuthVector=_POINT,
    roofMaterialType=_TEXT,
    centroid=_POINT,
    coordinateSystem=struct_of(origin=_POINT),
    polygon=_POLYGON,
    penetrations=ArrayType(struct_of(id=_TEXT, obstructionId=_TEXT, ring=_RING)),
)
_BUILDING = struct_of(
    isPrimaryBuilding=BooleanType(),
    totalRoofArea=_TEXT,
    polygon=_POLYGON,
    mountingPlanes=ArrayType(_PLANE),
)
_OBSTRUCTION = struct_of(
    id=_TEXT,
    shapeType=_TEXT,
    featureName=_TEXT,
    radius=_TEXT,
    center=_POINT,
    ring=_RING,
)
DOCUMENT_SCHEMA = struct_of(
    id=_TEXT,
    installationId=_TEXT,
    dateCreated=_TEXT,
    version=_TEXT,
    externalSiteModelSourceId=_TEXT,
    siteModel=struct_of(
        buildings=ArrayType(_BUILDING), obstructions=ArrayType(_OBSTRUCTION)
    ),
)

# Metadata key for map columns: an upper bound on the number of entries per row.
MAX_ENTRIES = "maxEntries"

ROOT = ""
BUILDINGS = "siteModel.buildings"
PLANES = "siteModel.buildings.mountingPlanes"
OBSTRUCTIONS = "siteModel.obstructions"


class FieldKind(Enum):
    """How a field is cleaned when it is loaded into a table."""

    TEXT = "markers become null"
    MEASURE = "read as a number"
    RAW = "left as it is"


class Field(NamedTuple):
    """A document field, located by its parent array and its path within each array element."""

    owner: str
    path: str
    kind: FieldKind = FieldKind.RAW


FIELDS = {
    "document_id": Field(ROOT, "id", FieldKind.TEXT),
    "installation_id": Field(ROOT, "installationId", FieldKind.TEXT),
    "date_created": Field(ROOT, "dateCreated", FieldKind.TEXT),
    "version": Field(ROOT, "version", FieldKind.TEXT),
    "source_id": Field(ROOT, "externalSiteModelSourceId", FieldKind.TEXT),
    "site_obstructions": Field(ROOT, OBSTRUCTIONS),
    "is_primary_building": Field(BUILDINGS, "isPrimaryBuilding"),
    "total_roof_area": Field(BUILDINGS, "totalRoofArea", FieldKind.MEASURE),
    "building_outline": Field(BUILDINGS, "polygon.exteriorRing.edges"),
    "building_holes": Field(BUILDINGS, "polygon.interiorRings"),
    "building_planes": Field(BUILDINGS, "mountingPlanes"),
    "plane_id": Field(PLANES, "id", FieldKind.TEXT),
    "material": Field(PLANES, "roofMaterialType", FieldKind.TEXT),
    "area": Field(PLANES, "area", FieldKind.MEASURE),
    "pitch": Field(PLANES, "pitchAngle", FieldKind.MEASURE),
    "azimuth": Field(PLANES, "azimuthAngle", FieldKind.MEASURE),
    "solar_access": Field(PLANES, "solarAccess", FieldKind.MEASURE),
    "centroid_x": Field(PLANES, "centroid.x"),
    "centroid_y": Field(PLANES, "centroid.y"),
    "azimuth_vector_x": Field(PLANES, "azimuthVector.x"),
    "azimuth_vector_y": Field(PLANES, "azimuthVector.y"),
    "origin_x": Field(PLANES, "coordinateSystem.origin.x"),
    "origin_y": Field(PLANES, "coordinateSystem.origin.y"),
    "outline": Field(PLANES, "polygon.exteriorRing.edges"),
    "holes": Field(PLANES, "polygon.interiorRings"),
    "penetrations": Field(PLANES, "penetrations"),
    "obstruction_id": Field(OBSTRUCTIONS, "id", FieldKind.TEXT),
    "shape": Field(OBSTRUCTIONS, "shapeType", FieldKind.TEXT),
    "feature": Field(OBSTRUCTIONS, "featureName", FieldKind.TEXT),
    "radius": Field(OBSTRUCTIONS, "radius", FieldKind.MEASURE),
    "center_x": Field(OBSTRUCTIONS, "center.x"),
    "center_y": Field(OBSTRUCTIONS, "center.y"),
    "ring": Field(OBSTRUCTIONS, "ring.edges"),
}

# Scalar (non-array) fields that any document can contain, by nesting level.
DOCUMENT_VALUES = (
    "document_id",
    "installation_id",
    "date_created",
    "version",
    "source_id",
)
BUILDING_VALUES = ("is_primary_building", "total_roof_area")
PLANE_VALUES = (
    "plane_id",
    "material",
    "area",
    "pitch",
    "azimuth",
    "centroid_x",
    "centroid_y",
    "azimuth_vector_x",
    "azimuth_vector_y",
    "origin_x",
    "origin_y",
)
OBSTRUCTION_VALUES = (
    "obstruction_id",
    "shape",
    "feature",
    "radius",
    "center_x",
    "center_y",
)


def resolve_part_path(part: str) -> list[str]:
    """Resolve a part (a field alias with an optional dotted suffix) to its path from the root.

    For example, "area" is the plane area and "outline.start" is the start of each outline edge.
    """
    name, *subpath = part.split(".")
    field = FIELDS[name]
    return [
        key
        for key in (*field.owner.split("."), *field.path.split("."), *subpath)
        if key
    ]


def fields_in(parts: Iterable[str]) -> list[str]:
    """Return the distinct field aliases referenced by `parts`."""
    return list(dict.fromkeys(part.partition(".")[0] for part in parts))


def find_field(data_type: DataType | None, name: str) -> StructField | None:
    """Look up a struct field case-insensitively, as Spark does. Return None if not found."""
    if not isinstance(data_type, StructType):
        return None
    return next(
        (field for field in data_type if field.name.lower() == name.lower()), None
    )


def type_at(data_type: DataType | None, path: Sequence[str]) -> DataType | None:
    """Return the type of the field at `path`, traversing arrays, or None if not found."""
    for key in path:
        parent_type = (
            data_type.elementType if isinstance(data_type, ArrayType) else data_type
        )
        field = find_field(parent_type, key)
        data_type = field.dataType if field else None
    return data_type


def prune_to_paths(data_type: DataType, paths: Iterable[Sequence[str]]) -> DataType:
    """Prune a type to the given field paths, traversing arrays."""
    paths = list(paths)
    if not all(paths):
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_to_paths(data_type.elementType, paths))
    pruned = StructType()
    for field in data_type:
        subpaths = [path[1:] for path in paths if path[0].lower() == field.name.lower()]
        if subpaths:
            pruned.add(field.name, prune_to_paths(field.dataType, subpaths))
    return pruned


def prune_to_parts(schema: StructType, parts: Iterable[str]) -> StructType:
    """Prune `siteModel` to the given parts, keeping all other top-level fields."""
    header_paths = [[name] for name in schema.names if name != "siteModel"]
    return prune_to_paths(
        schema, header_paths + [resolve_part_path(part) for part in parts]
    )


def merge_types(first: DataType, second: DataType) -> DataType:
    """Merge two types by field name, taking name casing from `first` and types from `second`."""
    if isinstance(first, ArrayType) and isinstance(second, ArrayType):
        return ArrayType(merge_types(first.elementType, second.elementType))
    if not (isinstance(first, StructType) and isinstance(second, StructType)):
        return second
    merged = StructType()
    for field in first:
        other = find_field(second, field.name) or field
        metadata = max(
            field.metadata, other.metadata, key=lambda meta: meta.get(MAX_ENTRIES, 0)
        )
        merged.add(
            field.name, merge_types(field.dataType, other.dataType), metadata=metadata
        )
    for field in second:
        if find_field(first, field.name) is None:
            merged.add(field.name, field.dataType, metadata=field.metadata)
    return merged
