"""Compute exact statistics for plane areas and obstruction radii."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lit,
    month,
    struct,
    transform,
    when,
    year,
)

from ridgeline.functions.lists import bind_once
from ridgeline.functions.times import utc_month
from ridgeline.operators.clipping import sigma_clip
from ridgeline.operators.columns import add_prefix, alias_columns
from ridgeline.operators.describe import sample_stddev
from ridgeline.operators.joins import lookup_join
from ridgeline.operators.nested import explode_with_position
from ridgeline.plans.entities import (
    EDGE_COUNT_PARTS,
    PLANE_KEY,
    archived,
    archived_obstructions,
    archived_planes,
    created_at,
    plane_list,
    planes,
    planes_with_fan_out,
)
from ridgeline.runtime.scratch import checkpoint
from ridgeline.schema import DOCUMENT_SCHEMA, prune_to_parts
from ridgeline.sources.parsing import accepted, parse_documents
from ridgeline.sources.tables import read_input_files

_AREAS = {"total": "total_roof_area", "area": "area"}

# The document fields required by `material_statistics`.
STATISTICS_PARTS = ("material", *_AREAS.values(), *EDGE_COUNT_PARTS)


def material_statistics(documents: DataFrame, stored: bool = False) -> DataFrame:
    """Compute the wide table's roof and plane area statistics per material and document id.

    Each plane is weighted by its fan-out to avoid materialising the wide table. The planes are
    read twice, so they are checkpointed unless the documents come from a `stored` table.
    """
    keys = ["material", "document_id"]
    rows = planes_with_fan_out(documents, *keys, *_AREAS.values())
    return sample_stddev(
        rows if stored else checkpoint(rows), keys, _AREAS, weight="fan_out"
    )


def fleet_statistics(documents: DataFrame) -> DataFrame:
    """Compute plane area statistics per material, plus the fan-out-weighted (wide table) mean."""
    rows = checkpoint(planes_with_fan_out(documents, "material", "area"))
    weight = when(col("area").isNotNull(), col("fan_out"))
    weighted_mean = F.sum(col("area") * weight) / F.sum(weight)
    weighted_stats = rows.groupBy("material").agg(weighted_mean.alias("wide_mean"))
    return sample_stddev(rows, ["material"], {"area": "area"}).join(
        weighted_stats.hint("merge"), "material"
    )


def find_area_outliers(plane_rows: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return planes whose area is over `iqr_multiplier` IQRs outside their material's quartiles."""
    rows = plane_rows.dropna(subset=["material", "area"])
    stats = sample_stddev(rows, ["material"], {"area": "area"})
    quartiles = stats.select("material", *alias_columns(p25="area_p25", p75="area_p75"))
    area = col("area")
    p25 = col("p25")
    p75 = col("p75")
    margin = (p75 - p25) * iqr_multiplier
    side = when(area < p25 - margin, "low").when(area > p75 + margin, "high")
    classified = lookup_join(rows, quartiles, ["material"], "inner").withColumn(
        "side", side
    )
    return classified.filter(col("side").isNotNull())


def build_plane_cube(documents: DataFrame) -> DataFrame:
    """Build a cube of plane count, document count and area by version, material and primary flag.

    Distinct documents are counted without shuffling their keys: within each document, the first
    plane of every cube cell is flagged, and the flags are summed as an additive measure.
    """
    grouping_sets = [
        ("material", "is_primary_building"),
        ("material",),
        ("is_primary_building",),
        (),
    ]

    def find_first_positions(fields: tuple[str, ...]) -> Column:
        return bind_once(
            transform(
                "planes", lambda plane: struct(*(plane[name] for name in fields))
            ),
            lambda keys: transform(
                array_distinct(keys), lambda key: array_position(keys, key)
            ),
        )

    with_planes = documents.withColumn(
        "planes", plane_list("material", "is_primary_building", "area")
    )
    with_planes = with_planes.select(
        "version",
        "planes",
        array(*map(find_first_positions, grouping_sets)).alias("firsts"),
    )
    rows = explode_with_position(with_planes, "planes", "plane")
    first_plane_flags = [
        array_contains(get("firsts", i), col("plane_no"))
        for i in range(len(grouping_sets))
    ]
    pre_aggregated = rows.groupBy(
        "version", "plane.material", "plane.is_primary_building"
    ).agg(
        count("*").alias("planes"),
        F.sum("plane.area").alias("area"),
        *(
            count_if(is_first).alias(f"opens_{i}")
            for i, is_first in enumerate(first_plane_flags)
        ),
    )
    # Each document has one version, so only the lowest two grouping id bits select the count.
    document_counts = array(*(F.sum(f"opens_{i}") for i in range(len(grouping_sets))))
    dimensions = ["version", "material", "is_primary_building"]
    cube = pre_aggregated.cube(*dimensions).agg(
        *alias_columns(
            rolled_up=grouping_id().cast("int"),
            planes=F.sum("planes"),
            documents=get(
                document_counts, (grouping_id() % len(grouping_sets)).cast("int")
            ),
            area=F.sum("area"),
        )
    )
    return cube.select("rolled_up", *dimensions, "planes", "documents", "area")


def share_by_month(documents: DataFrame) -> DataFrame:
    """Count planes by material and month saved, with share, prior-month count and running total."""
    with_month = documents.withColumn("month_start", utc_month(created_at()))
    keys = ["month_start", "material"]
    counts = planes(with_month, *keys).groupBy(*keys).agg(count("*").alias("planes"))
    counts = checkpoint(counts).dropna()
    totals = counts.groupBy("month_start").agg(F.sum("planes").alias("all_planes"))
    month_window = Window.partitionBy("material").orderBy(
        year("month_start") * 12 + month("month_start")
    )
    return lookup_join(counts, totals, ["month_start"]).select(
        *counts.columns,
        *alias_columns(
            share=col("planes") / col("all_planes"),
            previous_planes=coalesce(
                F.sum("planes").over(month_window.rangeBetween(-1, -1)), lit(0)
            ),
            running_planes=F.sum("planes").over(month_window),
        ),
    )


def roof_material_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analyst summary of the input files: area statistics per material and document."""
    parsed = parse_documents(
        read_input_files(spark, data_dir),
        prune_to_parts(DOCUMENT_SCHEMA, STATISTICS_PARTS),
    )
    return material_statistics(accepted(parsed))


def installation_material_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted roof and plane area statistics per installation and material."""
    keys = ["installation_id", "material"]
    return sample_stddev(
        archived_planes(spark, data_dir, *keys, *_AREAS.values()), keys, _AREAS
    )


def fleet_material_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise archived plane areas per material, showing how edge fan-out biases the mean."""
    return fleet_statistics(
        archived(spark, data_dir, "material", "area", *EDGE_COUNT_PARTS)
    )


def obstruction_radius_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute obstruction radius statistics per shape and feature across the archive."""
    rows = archived_obstructions(spark, data_dir, "shape", "feature", "radius")
    return sample_stddev(
        rows, ["shape", "feature"], {"radius": "radius"}, size_as="obstructions"
    )


def area_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived planes whose area is an outlier for their material, e.g. due to wrong units."""
    return find_area_outliers(
        archived_planes(spark, data_dir, *PLANE_KEY, "material", "area")
    )


def clipped_area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plane area statistics per material after sigma clipping to convergence."""
    clipped = sigma_clip(
        archived_planes(spark, data_dir, "material", "area"), ["material"], "area"
    )
    return add_prefix(clipped, "area_", keep=["material", "rounds", "kept", "removed"])


def area_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the archive's planes, documents and area by version, material and primary flag."""
    return build_plane_cube(
        archived(spark, data_dir, "material", "is_primary_building", "area")
    )


def monthly_material_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each roof material's monthly share of the modelled planes."""
    return share_by_month(archived(spark, data_dir, "material"))
