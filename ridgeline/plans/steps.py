"""Individual flattening and cleaning steps, each run in isolation on the archive.

Use these tables to trace an incorrect exported value to the step that introduced it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, explode

from ridgeline.functions.angles import RECOMMENDED_RANGES
from ridgeline.functions.lists import empty_to_null, is_non_empty
from ridgeline.functions.values import number
from ridgeline.operators.columns import (
    add_prefix,
    alias_columns,
    replace_sentinels_with_null,
    union_by_name,
)
from ridgeline.operators.describe import all_present, shapes
from ridgeline.operators.joins import natural_left_join
from ridgeline.operators.nested import (
    flatten_child_records,
    explode_with_position,
    flatten_records,
    flatten_structs,
)
from ridgeline.plans import tables, wide
from ridgeline.plans.entities import (
    OBSTRUCTION_KEY,
    PLANE_KEY,
    archived,
    archived_planes,
    buildings,
    obstructions,
    planes,
    raw_field,
)
from ridgeline.plans.profiles import MEASURES, raw_values
from ridgeline.schema import DOCUMENT_VALUES, OBSTRUCTIONS, resolve_part_path
from ridgeline.sources.tables import archive


def version_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived documents that pass the version check."""
    return archived(spark, data_dir).select("doc_key", "id", "version")


def nullify_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived document's fields with sentinel values replaced by null."""
    raw_columns = (raw_field(name).alias(name) for name in DOCUMENT_VALUES)
    return replace_sentinels_with_null(
        archive(spark, data_dir).read().select("doc_key", *raw_columns)
    )


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw area, angle and radius alongside its parsed numeric value."""
    df = raw_values(archived(spark, data_dir, *MEASURES), *MEASURES)
    df = df.select("doc_key", "field_name", explode("raw_values").alias("raw_value"))
    return df.withColumn("number", number(col("raw_value")))


def clamp_pitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plane's pitch before and after clamping to [30, 45] degrees."""
    return _clamp_plane_angle(spark, data_dir, "pitch")


def clamp_azimuth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plane's azimuth before and after clamping to [90, 270] degrees."""
    return _clamp_plane_angle(spark, data_dir, "azimuth")


def empty_array_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each obstruction's ring size before and after converting empty arrays to null."""
    df = obstructions(archived(spark, data_dir, "ring.id"), *OBSTRUCTION_KEY, "ring")
    size_before = array_size("ring")
    size_after = array_size(empty_to_null(col("ring")))
    return df.select(
        *OBSTRUCTION_KEY,
        *alias_columns(edges_before=size_before, edges_after=size_after),
    )


def filter_has_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planes that have penetrations, with their penetration counts."""
    df = planes(
        archived(spark, data_dir, "penetrations.id"), *PLANE_KEY, "penetrations"
    )
    with_penetrations_df = df.filter(is_non_empty(col("penetrations")))
    return with_penetrations_df.withColumn("penetrations", array_size("penetrations"))


def all_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per document whether every plane has a non-null id, material and measures."""
    fields = ("plane_id", "material", "area", "pitch", "azimuth")
    return all_present(
        archived_planes(spark, data_dir, "doc_key", *fields), ["doc_key"], fields
    )


def explode_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode penetrations into rows, keeping one null-filled row for each plane that has none."""
    df = planes(
        archived(spark, data_dir, "penetrations.id"), *PLANE_KEY, "penetrations"
    )
    df = explode_with_position(df, "penetrations", "penetration", outer=True)
    return df.select(
        *PLANE_KEY, "penetration_no", col("penetration.id").alias("penetration_id")
    )


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each obstruction's id and center into columns named after their field paths."""
    documents = archived(spark, data_dir, "obstruction_id", "center_x", "center_y")
    df = explode_with_position(documents, OBSTRUCTIONS, "obstruction")
    return flatten_structs(df.select(*OBSTRUCTION_KEY, "obstruction"))


def flatten_array_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the building table's outline column into one row per edge."""
    documents = archived(spark, data_dir, "building_outline")
    df = buildings(documents, "doc_key", "building_no", "building_outline")
    return flatten_records(
        df, "building_outline", keep=["doc_key", "building_no"], prefix="edge"
    )


def normalize_record_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each plane's raw fields by following the record path from the document root."""
    documents = archived(
        spark, data_dir, "plane_id", "material", "area", "pitch", "azimuth"
    )
    return flatten_records(
        documents,
        resolve_part_path("building_planes"),
        keep=["doc_key"],
        prefix="plane",
    )


def carry_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plane id with raw fields propagated from its parent document and building."""
    ancestors = (
        "document_id",
        "installation_id",
        "is_primary_building",
        "total_roof_area",
    )
    documents = archived(spark, data_dir, "plane_id", *ancestors)
    paths = [resolve_part_path(name) for name in ancestors]
    return flatten_records(
        documents, resolve_part_path("building_planes"), paths, ["doc_key"], "plane"
    )


def tag_parent_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each penetration with its parent plane id, skipping planes without an id."""
    parts = ("plane_id", "penetrations.id", "penetrations.obstructionId")
    planes_df = planes(
        archived(spark, data_dir, *parts), "doc_key", "plane_id", "penetrations"
    )
    return flatten_child_records(
        planes_df, ["doc_key", "plane_id"], "penetrations", prefix="penetration"
    )


def prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix the outline edge columns to avoid name collisions with the hole edge columns."""
    return _prefix_edge_columns(
        tables.plane_exterior_edges(spark, data_dir), "exterior_"
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the id columns of the penetration edges to their export names."""
    return tables.penetration_edges(spark, data_dir).withColumnsRenamed(
        wide.SHORT_PLANE_NAMES
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each obstruction's raw fields with the edge array dropped."""
    df = flatten_records(
        archived(spark, data_dir), OBSTRUCTIONS, (), ["doc_key"], "obstruction"
    )
    return df.drop("obstruction_ring_edges")


def union_ring_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the outline and hole edges by name, filling missing columns with null."""
    hole_edges_df = _prefix_edge_columns(
        tables.plane_interior_edges(spark, data_dir), "interior_"
    )
    return union_by_name([prefix_columns(spark, data_dir), hole_edges_df])


def join_on_shared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the flattened planes to the penetration edges on their common columns."""
    planes_df = archived_planes(spark, data_dir, *PLANE_KEY, "plane_id")
    return natural_left_join(planes_df, tables.penetration_edges(spark, data_dir))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts that an export of the archive would produce."""
    documents = archived(spark, data_dir)
    return shapes({name: flatten(documents) for name, flatten in wide.TABLES.items()})


def _clamp_plane_angle(spark: SparkSession, data_dir: str, angle: str) -> DataFrame:
    df = archived_planes(spark, data_dir, *PLANE_KEY, angle)
    return df.withColumn(
        f"corrected_{angle}", RECOMMENDED_RANGES[angle].clamp(col(angle))
    )


def _prefix_edge_columns(edges_df: DataFrame, prefix: str) -> DataFrame:
    return add_prefix(edges_df, prefix, keep=["doc_key", "plane_id"])
