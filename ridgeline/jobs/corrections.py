"""Write angle corrections back into full documents for downstream tools that read site models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from ridgeline.functions.angles import RECOMMENDED_RANGES, AngleRange
from ridgeline.operators.nested import explode_with_position
from ridgeline.operators.skew import repartition_small_scan
from ridgeline.plans.entities import (
    EDGE_COUNT_PARTS,
    PLANE_KEY,
    PLANE_LISTS,
    archived,
    field,
    penetration_edge_count,
    raw_field,
    ring_edge_count,
)
from ridgeline.runtime.scratch import fresh_folder
from ridgeline.schema import BUILDINGS, FIELDS, PLANES, prune_to_parts
from ridgeline.sources.sinks import read_json_lines, write_json_lines

TABLE = "correctedDocuments"


def correct_documents(
    documents_df: DataFrame, ranges: Mapping[str, AngleRange] = RECOMMENDED_RANGES
) -> DataFrame:
    """Return the documents with each plane's angles parsed as numbers and clamped to `ranges`."""

    def correct_plane(plane: Column) -> Column:
        corrected = plane
        for angle, angle_range in ranges.items():
            corrected = corrected.withField(
                FIELDS[angle].path, angle_range.clamp(field(angle, plane))
            )
        return corrected

    def correct_building(building: Column) -> Column:
        planes = transform(building["mountingPlanes"], correct_plane)
        return building.withField("mountingPlanes", planes)

    site_model = col("siteModel").withField(
        "buildings", transform(BUILDINGS, correct_building)
    )
    return documents_df.withColumn("siteModel", site_model)


def write_corrections(
    documents_df: DataFrame,
    output_dir: str,
    ranges: Mapping[str, AngleRange] = RECOMMENDED_RANGES,
) -> DataFrame:
    """Write the corrected documents as JSON Lines to `correctedDocuments`, and read them back."""
    return write_json_lines(correct_documents(documents_df, ranges), output_dir, TABLE)


def write_corrected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as JSON with corrected angles, and return the planes from that output."""
    output_dir = fresh_folder(spark, "corrected")
    corrected_df = write_corrections(
        repartition_small_scan(archived(spark, data_dir), "doc_key"), output_dir
    )
    field_names = ("plane_id", "material", "pitch", "azimuth")
    pruned_schema = prune_to_parts(
        corrected_df.schema, [*field_names, *EDGE_COUNT_PARTS]
    )
    df = read_json_lines(spark, f"{output_dir}/{TABLE}", pruned_schema)
    df = explode_with_position(
        explode_with_position(df, PLANES, "building"), "building", "plane"
    )

    plane = col("plane")
    exterior_ring, holes, penetrations = (
        raw_field(name, plane) for name in PLANE_LISTS
    )
    edge_count = ring_edge_count(exterior_ring, holes) + penetration_edge_count(
        penetrations
    )
    raw_columns = (raw_field(name, plane).alias(name) for name in field_names)
    return df.select(*PLANE_KEY, *raw_columns, edge_count.alias("edges"))
