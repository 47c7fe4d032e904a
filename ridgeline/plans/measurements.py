"""Geometric measurements: winding order, usable area, obstruction locations and plane adjacency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    cos,
    greatest,
    least,
    lit,
    radians,
    struct,
    transform,
    when,
)

from ridgeline.functions import geometry
from ridgeline.functions.lists import is_non_empty, length, members, sum_values
from ridgeline.functions.values import clean_text, is_finite
from ridgeline.operators.columns import evaluate_once, alias_columns
from ridgeline.operators.components import member_components
from ridgeline.operators.nested import explode_with_position
from ridgeline.operators.skew import repartition_small_scan
from ridgeline.plans.entities import (
    OBSTRUCTION_KEY,
    PLANE_KEY,
    archived,
    archived_planes,
    buildings,
    obstruction_list,
    plane_list,
    planes,
    raw_field,
)
from ridgeline.schema import OBSTRUCTIONS


def check_hole_winding(planes_df: DataFrame) -> DataFrame:
    """Compare each hole's stated winding direction with the one computed from its vertices."""
    holes_df = explode_with_position(planes_df, "holes", "ring")
    df = holes_df.withColumn(
        "enclosed", geometry.signed_area(col("ring.edges"))
    ).select(
        *PLANE_KEY,
        "ring_no",
        clean_text(col("ring.windingDirection")).alias("stated"),
        geometry.winding_direction(col("enclosed")).alias("measured"),
    )
    return df.withColumn("agrees", col("stated") == col("measured"))


def measure_planes(planes_df: DataFrame) -> DataFrame:
    """Compute the perimeter, ring areas and usable panel area of each plane with a valid outline.

    Rings are drawn in plan view, so the net area is divided by cos(pitch) to get the sloped area.
    """
    outline, pitch = col("outline"), col("pitch")
    df = planes_df.filter(geometry.is_sound(outline)).select(
        *PLANE_KEY,
        "pitch",
        *alias_columns(
            perimeter=geometry.perimeter(outline),
            outline_area=geometry.enclosed_area(outline),
            hole_area=sum_values(col("holes.edges"), geometry.enclosed_area),
            penetration_area=sum_values(
                col("penetrations.ring.edges"), geometry.enclosed_area
            ),
        ),
    )
    net_area = col("outline_area") - col("hole_area") - col("penetration_area")
    usable_area = when(
        (pitch >= 0) & (pitch < 90), greatest(net_area, lit(0)) / cos(radians(pitch))
    )
    return df.withColumn("usable_area", usable_area).drop("pitch")


def locate_obstructions(documents_df: DataFrame) -> DataFrame:
    """Return each obstruction's location, with the count and first of the planes containing it.

    Only planes in the same document are considered.
    """

    def build_region(plane: Column) -> Column:
        return geometry.prepare_region(
            plane["outline"], label=plane.dropFields("outline")
        )

    def get_location(obstruction: Column) -> Column:
        x = obstruction["center_x"]
        y = obstruction["center_y"]
        # Upstream producers use (0, 0) as a placeholder when an obstruction has no center.
        center = when(
            is_finite(x) & is_finite(y) & ((x != 0) | (y != 0)), geometry.point(x, y)
        )
        return coalesce(geometry.vertex_centroid(obstruction["ring"]), center)

    def find_covering_planes(point: Column) -> Column:
        x, y = point["x"], point["y"]
        return struct(
            *alias_columns(
                spot_x=x,
                spot_y=y,
                below=geometry.find_covering_labels(col("roof"), x, y),
            )
        )

    sites_df = evaluate_once(
        documents_df.filter(is_non_empty(col(OBSTRUCTIONS))),
        roof=geometry.build_strip_index(transform(plane_list("outline"), build_region)),
        spots=transform(obstruction_list("ring", "center_x", "center_y"), get_location),
    )
    df = explode_with_position(
        sites_df, transform("spots", find_covering_planes), "obstruction"
    )
    first_plane = array_min("obstruction.below")
    return df.select(
        *OBSTRUCTION_KEY,
        "obstruction.spot_x",
        "obstruction.spot_y",
        length(col("obstruction.below")).cast("long").alias("covering_planes"),
        *alias_columns(
            building_no=first_plane["building_no"], plane_no=first_plane["plane_no"]
        ),
    )


def group_into_sections(documents_df: DataFrame) -> DataFrame:
    """Group each building's planes into sections connected by shared outline edges."""

    def to_undirected(edge: Column) -> Column:
        low = least(edge["a"], edge["b"])
        high = greatest(edge["a"], edge["b"])
        return struct(
            *alias_columns(x1=low["x"], y1=low["y"], x2=high["x"], y2=high["y"])
        )

    def extract_edges(outline: Column) -> Column:
        valid_edges = F.filter(
            geometry.sides(outline), lambda edge: edge["a"] != edge["b"]
        )
        return members(
            when(geometry.is_sound(outline), transform(valid_edges, to_undirected))
        )

    building_planes = col("building_planes")
    df = buildings(documents_df, "doc_key", "building_no", "building_planes")
    sections = member_components(
        transform(raw_field("outline", building_planes), extract_edges)
    )
    df = explode_with_position(
        df.filter(is_non_empty(building_planes)), sections, "plane"
    )
    return df.select(
        *PLANE_KEY,
        *alias_columns(section_no="plane.first", section_planes="plane.size"),
    )


def hole_winding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each hole in an archived plane matches its stated winding direction."""
    return check_hole_winding(archived_planes(spark, data_dir, *PLANE_KEY, "holes"))


def usable_plane_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the usable area of each archived plane, excluding holes and penetrations."""
    parts = (
        "pitch",
        "outline.start",
        "holes.edges.start",
        "penetrations.ring.edges.start",
    )
    documents_df = repartition_small_scan(archived(spark, data_dir, *parts), "doc_key")
    planes_df = planes(
        documents_df, *PLANE_KEY, "pitch", "outline", "holes", "penetrations"
    )
    return measure_planes(planes_df)


def obstructions_on_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the plane containing each archived obstruction, regardless of penetration links."""
    parts = ("outline.start", "ring.start", "center_x", "center_y")
    return locate_obstructions(
        repartition_small_scan(archived(spark, data_dir, *parts), "doc_key")
    )


def roof_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the connected roof section that each archived plane belongs to."""
    return group_into_sections(
        archived(spark, data_dir, "outline.start.x", "outline.start.y")
    )
