"""The three wide export tables: mounting planes, obstructions and building outlines.

Columns are derived from the document schema and named after field paths, so any field a producer
adds to a plane, obstruction or edge is included. Each parent's edges are exploded from its own row,
so none of the tables needs a join or a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode_outer, lit, struct, transform

from ridgeline.functions.angles import RECOMMENDED_RANGES, AngleRange
from ridgeline.functions.lists import flat_map, members
from ridgeline.functions.values import number
from ridgeline.operators.columns import (
    alias_columns,
    replace_sentinels_with_null,
    select_as,
)
from ridgeline.operators.nested import (
    append_flattened_columns,
    flat_name,
    flatten_records,
)
from ridgeline.operators.skew import repartition_small_scan
from ridgeline.plans.entities import PLANE_LISTS, archived
from ridgeline.schema import (
    BUILDING_VALUES,
    DOCUMENT_VALUES,
    FIELDS,
    OBSTRUCTIONS,
    OBSTRUCTION_VALUES,
    PLANES,
    PLANE_VALUES,
    FieldKind,
    resolve_part_path,
)


def wide_column_name(part: str) -> str:
    """Return the wide-table column name for a document part, such as "area" or "outline.id"."""
    return flat_name(resolve_part_path(part))


# Export column names that differ from their field paths. A penetration edge uses its parent
# penetration's id instead of its own.
WINDING_DIRECTION = (
    "siteModel_buildings_mountingPlanes_polygon_interiorRing_edges_windingDirection"
)
PENETRATION_ID = "siteModel_buildings_mountingPlanes_penetrations_ring_edges_id"
PENETRATION_OBSTRUCTION_ID = (
    "siteModel_buildings_mountingPlanes_penetrations_ring_edges_obstructionId"
)
OBSTRUCTION_EDGE = "siteModel_obstructions_edges"

PLANE_ANCESTORS = (*DOCUMENT_VALUES, *BUILDING_VALUES)
PLANE_COLUMNS = (*PLANE_ANCESTORS, *PLANE_VALUES)
OBSTRUCTION_COLUMNS = (*DOCUMENT_VALUES, *OBSTRUCTION_VALUES)


def edge_aliases(alias_prefix: str, source_prefix: str) -> dict[str, str]:
    """Return `select_as` aliases for the id and start point of a flattened edge."""
    return {
        f"{alias_prefix}_id": f"{source_prefix}_id",
        f"{alias_prefix}_x": f"{source_prefix}_start_x",
        f"{alias_prefix}_y": f"{source_prefix}_start_y",
    }


# Short `select_as` aliases for the columns that are always present in each wide table.
SHORT_PLANE_NAMES = {
    **{name: wide_column_name(name) for name in PLANE_COLUMNS},
    **edge_aliases("exterior", wide_column_name("outline")),
    **edge_aliases("interior", wide_column_name("holes.edges")),
    "winding_direction": WINDING_DIRECTION,
    "penetration_id": PENETRATION_ID,
    "obstruction_id": PENETRATION_OBSTRUCTION_ID,
    "penetration_x": wide_column_name("penetrations.ring.edges.start.x"),
    "penetration_y": wide_column_name("penetrations.ring.edges.start.y"),
}
SHORT_OBSTRUCTION_NAMES = {
    **{name: wide_column_name(name) for name in OBSTRUCTION_COLUMNS},
    **edge_aliases("edge", OBSTRUCTION_EDGE),
}
SHORT_OUTLINE_NAMES = {
    "document_id": wide_column_name("document_id"),
    "installation_id": wide_column_name("installation_id"),
    **edge_aliases("edge", wide_column_name("building_outline")),
}


def wide_planes(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the Cartesian product of each plane's outline and hole edges with its penetration edges.

    A side with no edges contributes one null entry, so every plane has at least one row. Plane,
    building and document fields are cleaned; edge fields keep their raw values. Columns in `keep`
    are passed through.
    """
    df = _flatten_and_clean_records(documents, PLANES, PLANE_COLUMNS, keep)
    array_columns = [wide_column_name(name) for name in PLANE_LISTS]
    edge_columns = {
        wide_column_name("outline"): col("ring.exterior"),
        wide_column_name("holes.edges"): col("ring.interior"),
        WINDING_DIRECTION: col("ring.winding_direction"),
        PENETRATION_ID: col("pierced.penetration_id"),
        PENETRATION_OBSTRUCTION_ID: col("pierced.obstruction_id"),
        wide_column_name("penetrations.ring.edges"): col("pierced.edge").dropFields(
            "id"
        ),
    }
    edge_pairs_df = pair_edges(df, *map(col, array_columns))
    return append_flattened_columns(
        edge_pairs_df, edge_columns, dropping=[*array_columns, "ring", "pierced"]
    )


def wide_obstructions(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each obstruction's ring edges, or one row with null edge columns if it has none."""
    df = _flatten_and_clean_records(documents, OBSTRUCTIONS, OBSTRUCTION_COLUMNS, keep)
    df = df.withColumn("_edge", explode_outer(wide_column_name("ring")))
    edge_columns = {OBSTRUCTION_EDGE: col("_edge")}
    return append_flattened_columns(
        df, edge_columns, dropping=["_edge", wide_column_name("ring")]
    )


def building_outlines(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each building outline edge with its document and installation ids, as raw values."""
    ancestor_paths = [
        resolve_part_path("document_id"),
        resolve_part_path("installation_id"),
    ]
    edges_path = resolve_part_path("building_outline")
    return flatten_records(
        documents, edges_path, ancestor_paths, keep, rename_clashes=True
    )


# Export table builders, keyed by output table name.
TABLES = {
    "mountingPlanes": wide_planes,
    "obstructions": wide_obstructions,
    "buildingPolygon": building_outlines,
}


def correct_angles(
    df: DataFrame, ranges: Mapping[str, AngleRange] = RECOMMENDED_RANGES
) -> DataFrame:
    """Clamp pitch and azimuth in `wide_planes` output to `ranges`, keeping all rows and columns."""
    ranges_by_column = {
        wide_column_name(angle): bounds for angle, bounds in ranges.items()
    }
    return df.withColumns(
        {name: bounds.clamp(col(name)) for name, bounds in ranges_by_column.items()}
    )


def pair_edges(
    df: DataFrame, outline: Column, holes: Column, penetrations: Column
) -> DataFrame:
    """Explode each plane into one row per pair of ring edge (`ring`) and penetration edge (`pierced`).

    Either column is null if the plane has no such edges. `pierced` is a struct of `penetration_id`,
    `obstruction_id` and `edge`.
    """

    def build_penetration_entries(penetration: Column) -> Column:
        ids = alias_columns(
            penetration_id=penetration["id"],
            obstruction_id=penetration["obstructionId"],
        )
        return transform(
            penetration["ring"]["edges"], lambda e: struct(*ids, e.alias("edge"))
        )

    # Spark would fuse two explodes of plain columns and buffer all of a plane's pairs in memory.
    # Building the ring array inside its explode prevents the fusion, so the pairs are streamed.
    return (
        df.withColumn("pierced", flat_map(penetrations, build_penetration_entries))
        .withColumn("ring", explode_outer(ring_entries(outline, holes)))
        .withColumn("pierced", explode_outer("pierced"))
    )


def ring_entries(outline: Column, holes: Column) -> Column:
    """Combine a plane's outline and hole edges into one array of structs.

    Each struct sets either `exterior`, or `interior` and `winding_direction`, as indicated by `kind`.
    """

    def build_entry(kind: str, **fields: Column) -> Column:
        null_defaults = dict.fromkeys(
            ("exterior", "interior", "winding_direction"), lit(None)
        )
        return struct(*alias_columns(kind=lit(kind), **null_defaults | fields))

    def build_hole_entries(hole: Column) -> Column:
        direction = hole["windingDirection"]
        return transform(
            hole["edges"],
            lambda edge: build_entry(
                "interior", interior=edge, winding_direction=direction
            ),
        )

    exterior_entries = transform(
        members(outline), lambda edge: build_entry("exterior", exterior=edge)
    )
    return concat(exterior_entries, flat_map(holes, build_hole_entries))


def mounting_planes_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's wide mounting-plane table with unclamped angles."""
    documents = repartition_small_scan(archived(spark, data_dir), "doc_key")
    return select_as(wide_planes(documents), SHORT_PLANE_NAMES)


def corrected_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's wide mounting-plane table with angles clamped to the recommended ranges."""
    documents = repartition_small_scan(archived(spark, data_dir), "doc_key")
    return select_as(correct_angles(wide_planes(documents)), SHORT_PLANE_NAMES)


def obstructions_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's obstructions with their ring edges."""
    return select_as(
        wide_obstructions(archived(spark, data_dir)), SHORT_OBSTRUCTION_NAMES
    )


def building_polygon_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outline edges of the archive's buildings."""
    documents = archived(spark, data_dir, "building_outline")
    return select_as(building_outlines(documents), SHORT_OUTLINE_NAMES)


def _flatten_and_clean_records(
    documents: DataFrame, path: str, declared_fields: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Flatten and clean the records at `path`, including the ancestor fields in `declared_fields`."""
    ancestor_paths = [
        resolve_part_path(name)
        for name in declared_fields
        if FIELDS[name].owner != path
    ]
    df = flatten_records(documents, path, ancestor_paths, keep, rename_clashes=True)
    measures = [
        wide_column_name(name)
        for name in declared_fields
        if FIELDS[name].kind is FieldKind.MEASURE
    ]
    df = df.withColumns({name: number(col(name)) for name in measures})
    return replace_sentinels_with_null(df, keep=keep)
