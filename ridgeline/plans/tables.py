"""Narrow tables built from the archive: one row per building, plane, obstruction or edge."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from ridgeline.functions.lists import empty_to_null, length
from ridgeline.operators.columns import alias_columns, select_as, union_by_name
from ridgeline.operators.nested import (
    flatten_child_records,
    explode_with_position,
    flat_name,
)
from ridgeline.plans.entities import (
    OBSTRUCTION_KEY,
    PLANE_KEY,
    archived,
    archived_obstructions,
    archived_planes,
    buildings,
    delivered,
    obstructions,
    planes,
)
from ridgeline.plans.wide import OBSTRUCTION_COLUMNS, PLANE_COLUMNS, edge_aliases


def edge_table(
    parent_df: DataFrame, parent_id: str, edges: str, **ancestors: str
) -> DataFrame:
    """Flatten the edges at a path, including the document key, parent id and `ancestors` fields."""
    df = flatten_child_records(
        parent_df, ["doc_key", parent_id], edges, list(ancestors.values()), "edge"
    )
    aliases = {
        "doc_key": "doc_key",
        parent_id: parent_id,
        **{name: flat_name(path) for name, path in ancestors.items()},
        **edge_aliases("edge", "edge"),
    }
    return select_as(df, aliases)


def edge_columns(edge_col: str, prefix: str = "edge") -> list[Column]:
    """Return the id and start point of `edge_col`, aliased as `<prefix>_id`, `_x` and `_y`."""
    paths = {"id": "id", "x": "start.x", "y": "start.y"}
    return [
        col(f"{edge_col}.{path}").alias(f"{prefix}_{name}")
        for name, path in paths.items()
    ]


def mounting_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per plane, with its document and building fields and no edges."""
    documents = archived(spark, data_dir, *PLANE_COLUMNS, "penetrations.id")
    df = planes(documents, *PLANE_KEY, *PLANE_COLUMNS, "penetrations")
    return df.withColumn("penetrations", array_size(empty_to_null(col("penetrations"))))


def site_obstructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per obstruction, with its document fields and no edges."""
    documents = archived(spark, data_dir, *OBSTRUCTION_COLUMNS, "ring.id")
    df = obstructions(documents, *OBSTRUCTION_KEY, *OBSTRUCTION_COLUMNS, "ring")
    return df.withColumn("ring_edges", array_size(empty_to_null(col("ring")))).drop(
        "ring"
    )


def site_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per building with its array sizes; `building_no` 0 means "no building"."""
    building_fields = ("is_primary_building", "total_roof_area")
    array_columns = {
        "planes": "building_planes",
        "exterior_edges": "building_outline",
        "interior_rings": "building_holes",
    }
    documents = archived(
        spark,
        data_dir,
        *building_fields,
        "plane_id",
        "building_outline.id",
        "building_holes.windingDirection",
    )
    df = buildings(
        documents,
        "doc_key",
        "building_no",
        *building_fields,
        *array_columns.values(),
        outer=True,
    )
    has_building = col("building_no").isNotNull()
    return df.select(
        "doc_key",
        coalesce("building_no", lit(0)).alias("building_no"),
        *building_fields,
        *(
            when(has_building, length(col(column))).alias(name)
            for name, column in array_columns.items()
        ),
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the planes from the archive and the feed, allowing for their different schemas."""
    common_fields = ("plane_id", "material", "area", "pitch", "azimuth")
    batches = {
        "archive": (archived, "doc_key", (*common_fields, "origin_x", "origin_y")),
        "feed": (delivered, "delivery_id", (*common_fields, "solar_access")),
    }
    batch_dfs = []
    for batch, (read, key, fields) in batches.items():
        tagged_df = read(spark, data_dir, *fields).select(
            "*", *alias_columns(batch=lit(batch), row_key=key)
        )
        batch_dfs.append(
            planes(tagged_df, "batch", "row_key", "building_no", "plane_no", *fields)
        )
    return union_by_name(batch_dfs)


def plane_exterior_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per outline edge for planes that have an id."""
    planes_df = archived_planes(spark, data_dir, "doc_key", "plane_id", "outline")
    return edge_table(planes_df, "plane_id", "outline")


def plane_interior_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hole edge, with its winding direction, for planes that have an id."""
    planes_df = archived_planes(spark, data_dir, "doc_key", "plane_id", "holes")
    return edge_table(
        planes_df, "plane_id", "holes.edges", winding_direction="holes.windingDirection"
    )


def penetration_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per penetration edge, with the penetration's ids, for planes that have an id."""
    planes_df = archived_planes(spark, data_dir, "doc_key", "plane_id", "penetrations")
    id_paths = {
        "penetration_id": "penetrations.id",
        "obstruction_id": "penetrations.obstructionId",
    }
    return edge_table(
        planes_df, "plane_id", "penetrations.ring.edges", **id_paths
    ).drop("edge_id")


def obstruction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ring edge for obstructions that have an id."""
    obstructions_df = archived_obstructions(
        spark, data_dir, "doc_key", "obstruction_id", "ring"
    )
    return edge_table(obstructions_df, "obstruction_id", "ring")


def building_interior_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of holes in building outlines, which the outline export omits."""
    documents = archived(spark, data_dir, "building_holes")
    df = buildings(
        documents, "doc_key", "building_no", "id", "installationId", "building_holes"
    )
    df = explode_with_position(
        explode_with_position(df, "building_holes", "ring"), "ring.edges", "edge"
    )
    return df.select(
        "doc_key",
        "building_no",
        "ring_no",
        "edge_no",
        *alias_columns(
            document_id="id",
            installation_id="installationId",
            winding_direction="ring.windingDirection",
        ),
        *edge_columns("edge"),
    )
