"""Extract cleaned buildings, planes and obstructions as DataFrames or per-document arrays.

Callers specify the columns they need. Names in `schema.FIELDS` are read from the document and
cleaned; other columns, such as keys and positions, pass through unchanged.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, struct, transform

from ridgeline.functions.lists import (
    concat_all,
    sum_counts,
    length,
    members,
    sum_values,
)
from ridgeline.functions.times import instant
from ridgeline.functions.values import (
    SUPPORTED_VERSIONS,
    clean_text,
    is_supported,
    number,
    positive,
)
from ridgeline.operators.nested import explode_with_position
from ridgeline.schema import BUILDINGS, FIELDS, OBSTRUCTIONS, PLANES, ROOT, FieldKind
from ridgeline.sources.tables import archive, feed

PLANE_KEY = ("doc_key", "building_no", "plane_no")
OBSTRUCTION_KEY = ("doc_key", "obstruction_no")

# The arrays that hold a plane's edges, and the minimal projection needed to count those edges.
PLANE_LISTS = ("outline", "holes", "penetrations")
EDGE_COUNT_PARTS = ("outline.id", "holes.edges.id", "penetrations.ring.edges.id")


def filter_supported_versions(
    documents_df: DataFrame, versions: Sequence[str] = SUPPORTED_VERSIONS
) -> DataFrame:
    """Keep only documents with a supported format version."""
    return documents_df.filter(is_supported(col("version"), versions))


def raw_field(name: str, owner: Column | None = None) -> Column:
    """Return a raw field of the document, or of `owner` (a building, plane or obstruction)."""
    path = FIELDS[name].path
    return (
        col(path)
        if owner is None
        else reduce(lambda acc, key: acc[key], path.split("."), owner)
    )


def clean_field_value(name: str, value: Column) -> Column:
    """Clean `value` according to the named field's `FieldKind`."""
    kind = FIELDS[name].kind
    if kind is FieldKind.RAW:
        return value
    return number(value) if kind is FieldKind.MEASURE else clean_text(value)


def field(name: str, owner: Column | None = None) -> Column:
    """Return a cleaned field, aliased to its short name."""
    return clean_field_value(name, raw_field(name, owner)).alias(name)


def created_at() -> Column:
    """Return the document's creation timestamp, or null if it cannot be parsed."""
    return instant(raw_field("date_created")).alias("created_at")


def buildings(documents_df: DataFrame, *columns: str, outer: bool = False) -> DataFrame:
    """Explode to one row per building, numbered by `building_no`.

    With `outer`, documents without buildings also produce a row.
    """
    return _explode_levels(documents_df, {BUILDINGS: "building"}, columns, outer)


def planes(documents_df: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per mounting plane, numbered by `building_no` and `plane_no`."""
    return _explode_levels(
        documents_df, {BUILDINGS: "building", PLANES: "plane"}, columns
    )


def obstructions(documents_df: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per obstruction, numbered by `obstruction_no`."""
    return _explode_levels(documents_df, {OBSTRUCTIONS: "obstruction"}, columns)


def raw_planes() -> Column:
    """Flatten the raw planes of all the document's buildings into one array."""
    return concat_all(col(PLANES))


def raw_penetrations() -> Column:
    """Flatten the raw penetrations of all the document's planes into one array."""
    return concat_all(raw_planes()["penetrations"])


def plane_list(*names: str) -> Column:
    """Return the document's planes in order, as structs of both positions and the named fields."""

    def extract_planes(building: Column, i: Column) -> Column:
        def to_struct(plane: Column, j: Column) -> Column:
            owners = {BUILDINGS: building, PLANES: plane}
            fields = [field(name, owners[FIELDS[name].owner]) for name in names]
            return struct(
                (i + 1).alias("building_no"), (j + 1).alias("plane_no"), *fields
            )

        return transform(building["mountingPlanes"], to_struct)

    return concat_all(transform(BUILDINGS, extract_planes))


def obstruction_list(*names: str) -> Column:
    """Return the document's obstructions in order, as structs of position and the named fields."""

    def to_struct(obstruction: Column, i: Column) -> Column:
        fields = [field(name, obstruction) for name in names]
        return struct((i + 1).alias("obstruction_no"), *fields)

    return transform(members(col(OBSTRUCTIONS)), to_struct)


def plane_count() -> Column:
    """Count the planes in the document."""
    return sum_counts(col(PLANES), length).alias("planes")


def positive_area() -> Column:
    """Sum the document's positive plane areas, returning 0 if there are none."""
    return sum_values(transform(raw_planes()["area"], number), positive)


def ring_edge_count(outline: Column, holes: Column) -> Column:
    """Count the edges of a plane's outline and holes."""
    return length(outline) + sum_counts(holes["edges"], length)


def penetration_edge_count(penetrations: Column) -> Column:
    """Count the edges of a plane's penetrations."""
    return sum_counts(penetrations["ring"]["edges"], length)


def fan_out(outline: Column, holes: Column, penetrations: Column) -> Column:
    """Return a plane's row count in the wide table: ring edges times penetration edges."""
    ring_edges = ring_edge_count(outline, holes)
    penetration_edges = penetration_edge_count(penetrations)
    return greatest(ring_edges, lit(1)) * greatest(penetration_edges, lit(1))


def planes_with_fan_out(documents_df: DataFrame, *columns: str) -> DataFrame:
    """Return `planes` with a `fan_out` row count, which avoids building the wide table."""
    planes_df = planes(documents_df, *columns, *PLANE_LISTS)
    return planes_df.select(*columns, fan_out(*map(col, PLANE_LISTS)).alias("fan_out"))


def archived(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    """Read supported documents from the archive, optionally pruning the site model to `parts`."""
    return filter_supported_versions(archive(spark, data_dir).read(*parts))


def delivered(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    """Read supported documents from the feed, including duplicate deliveries."""
    return filter_supported_versions(feed(spark, data_dir).read(*parts))


def archived_planes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read planes from supported archived documents, scanning only the required fields."""
    return planes(
        archived(spark, data_dir, *(c for c in columns if c in FIELDS)), *columns
    )


def archived_obstructions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read obstructions from supported archived documents, scanning only the required fields."""
    return obstructions(
        archived(spark, data_dir, *(c for c in columns if c in FIELDS)), *columns
    )


def _explode_levels(
    documents_df: DataFrame,
    levels: Mapping[str, str],
    columns: Sequence[str],
    outer: bool = False,
) -> DataFrame:
    """Explode nested arrays level by level; `levels` maps each array's path to its element alias.

    Each level's fields are selected before the next explode. Otherwise they would be cleaned once
    per child, and Spark might copy the whole parent struct, siblings included, to every child row.
    """
    position_columns = [f"{alias}_no" for alias in levels.values()]
    passthrough = [
        name for name in columns if name not in FIELDS and name not in position_columns
    ]
    df, path, owner = documents_df, ROOT, None
    for child_path, alias in levels.items():
        fields = _fields_of(path, columns)
        items = (
            col(child_path)
            if owner is None
            else owner[child_path.removeprefix(f"{path}.")]
        )
        df = df.select(
            *passthrough,
            *(field(name, owner) for name in fields),
            items.alias("_items"),
        )
        df = explode_with_position(df, "_items", alias, outer)
        passthrough += [*fields, f"{alias}_no"]
        path, owner = child_path, col(alias)
    fields = _fields_of(path, columns)
    return df.select(
        *(field(name, owner) if name in fields else name for name in columns)
    )


def _fields_of(owner: str, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name in FIELDS and FIELDS[name].owner == owner]
