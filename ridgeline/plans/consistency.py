"""Intra-document consistency checks. Each runs within a single row, without a shuffle."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from ridgeline.functions.lists import (
    count_where,
    flat_map,
    group_by_field,
    length,
    members,
    sum_values,
    value_counts,
)
from ridgeline.functions.values import clean_text, holds, number
from ridgeline.operators.columns import alias_columns
from ridgeline.plans.entities import (
    OBSTRUCTION_KEY,
    archived,
    archived_obstructions,
    buildings,
    obstruction_list,
    plane_list,
    raw_penetrations,
    raw_planes,
)
from ridgeline.schema import BUILDINGS, OBSTRUCTIONS

# Maximum valid obstruction radius, in inches.
MAX_RADIUS = 12


def link_penetrations(documents: DataFrame) -> DataFrame:
    """Resolve each penetration's obstruction reference and report the link status."""

    def entry(obstruction_id: Column, **overrides: Column) -> Column:
        fields = {"known": lit(None), "place": lit(None), **overrides}
        return struct(*alias_columns(obstruction_id=obstruction_id, **fields))

    def extract_references(plane: Column) -> Column:
        def build_reference(penetration: Column, index: Column) -> Column:
            plane_key = {name: plane[name] for name in ("building_no", "plane_no")}
            penetration_key = struct(
                *alias_columns(**plane_key, penetration_no=index + 1)
            )
            return entry(
                clean_text(penetration["obstructionId"]), place=penetration_key
            )

        return transform(plane["penetrations"], build_reference)

    obstructions = obstruction_list("obstruction_id", "feature", "radius")
    entries = concat(
        transform(obstructions, lambda x: entry(x["obstruction_id"], known=x)),
        flat_map(plane_list("penetrations"), extract_references),
    )
    grouped_df = documents.withColumn(
        "same", explode(group_by_field(entries, "obstruction_id"))
    )
    ref_id = col("same")[0]["obstruction_id"]
    candidates = array_compact("same.known")
    match_count = when(ref_id.isNotNull(), length(candidates)).otherwise(0).cast("long")
    status = (
        when(ref_id.isNull(), "no_reference")
        .when(match_count == 0, "orphan")
        .when(match_count == 1, "linked")
        .otherwise("ambiguous")
    )
    unique_match = when(match_count == 1, candidates[0])
    cols = {"obstruction_id": ref_id, "matches": match_count, "status": status}
    cols |= {name: unique_match[name] for name in ("feature", "radius")}
    df = grouped_df.select(
        "doc_key", *alias_columns(**cols, places=array_compact("same.place"))
    )
    return df.select("doc_key", inline("places"), *cols)


def find_id_problems(documents: DataFrame) -> DataFrame:
    """Find duplicate and missing IDs per document and entity type."""

    def extract_ids(entity: str, items: Column) -> Column:
        ids = transform(members(items)["id"], lambda text: clean_text(text))
        return struct(lit(entity).alias("entity"), ids.alias("ids"))

    ids_by_entity = array(
        extract_ids("plane", raw_planes()),
        extract_ids("penetration", raw_penetrations()),
        extract_ids("obstruction", col(OBSTRUCTIONS)),
    )
    ids = col("ids")
    null_entry = struct(*alias_columns(value=lit(None), count=count_where(ids, isnull)))
    counts_df = documents.select("doc_key", inline(ids_by_entity)).select(
        "doc_key",
        "entity",
        inline(concat(value_counts(ids), array(null_entry))).alias(
            "member_id", "members"
        ),
    )
    is_missing = col("member_id").isNull()
    problem = when(is_missing, "missing").otherwise("repeated").alias("problem")
    return counts_df.filter(col("members") > when(is_missing, 0).otherwise(1)).select(
        "doc_key", "entity", "member_id", problem, "members"
    )


def reconcile_areas(documents: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Reconcile each building's stated roof area against the sum of its plane areas."""
    df = buildings(
        documents, "doc_key", "building_no", "total_roof_area", "building_planes"
    )
    df = df.withColumn(
        "areas", array_compact(transform("building_planes.area", number))
    )
    areas = col("areas")
    plane_count = length(col("building_planes")).cast("long")
    df = df.select(
        "doc_key",
        "building_no",
        *alias_columns(
            stated_area="total_roof_area",
            planes=plane_count,
            planes_without_area=plane_count - length(areas),
            plane_area=when(length(areas) > 0, sum_values(areas, lambda area: area)),
        ),
    )
    abs_diff = F.abs(col("stated_area") - col("plane_area"))
    status = (
        when(abs_diff.isNull() | (col("planes_without_area") > 0), "unknown")
        .when(abs_diff <= F.abs("stated_area") * tolerance, "match")
        .otherwise("mismatch")
    )
    return df.withColumn("status", status)


def check_primary_building(documents: DataFrame) -> DataFrame:
    """Return documents that do not flag exactly one building as primary."""
    flags = col(f"{BUILDINGS}.isPrimaryBuilding")
    counts_df = documents.select(
        "doc_key",
        length(flags).cast("long").alias("buildings"),
        count_where(flags, holds).alias("primary_buildings"),
        count_where(flags, isnull).alias("unflagged_buildings"),
    )
    problem = (
        when(col("buildings") == 0, "no_buildings")
        .when(col("primary_buildings") == 0, "no_primary")
        .otherwise("several_primary")
    )
    return counts_df.filter(col("primary_buildings") != 1).withColumn(
        "problem", problem
    )


def check_obstruction_rules(obstructions: DataFrame) -> DataFrame:
    """Return one row per obstruction and violated rule.

    Rectangles are defined only by their ring, so their radius and center must be zero. No other
    obstruction may have a zero radius. Those at MAX_RADIUS must be circular plastic vent pipes.
    """

    def has(**values: str | int) -> Column:
        return reduce(
            and_, (col(name).eqNullSafe(value) for name, value in values.items())
        )

    is_rectangle = has(shape="Ring", feature="Rectangle")
    violations = {
        "rectangle_radius": is_rectangle & ~has(radius=0),
        "rectangle_center": is_rectangle & ~has(center_x=0, center_y=0),
        "zero_radius": has(radius=0) & ~is_rectangle,
        "largest_radius": has(radius=MAX_RADIUS)
        & ~has(shape="Circle", feature="DWV-Plastic"),
        "radius_range": ~col("radius").between(0, MAX_RADIUS),
    }
    failed_rules = array(
        *(when(condition, name) for name, condition in violations.items())
    )
    return obstructions.select(
        *OBSTRUCTION_KEY,
        explode(failed_rules).alias("rule_name"),
        "shape",
        "feature",
        "radius",
    ).filter(col("rule_name").isNotNull())


def penetration_obstruction_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link penetrations to obstructions, flagging missing, orphaned and ambiguous references."""
    fields = ("penetrations.obstructionId", "obstruction_id", "feature", "radius")
    return link_penetrations(archived(spark, data_dir, *fields))


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate IDs per document, which make merges by ID drop or mix edges."""
    fields = ("plane_id", "penetrations.id", "obstruction_id")
    return find_id_problems(archived(spark, data_dir, *fields))


def roof_area_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each building's total plane area is within 1% of its stated roof area."""
    return reconcile_areas(archived(spark, data_dir, "total_roof_area", "area"))


def primary_building_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived documents with zero or multiple primary buildings."""
    return check_primary_building(archived(spark, data_dir, "is_primary_building"))


def obstruction_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived obstructions with inconsistent shape, feature, radius and center values."""
    columns = (*OBSTRUCTION_KEY, "shape", "feature", "radius", "center_x", "center_y")
    return check_obstruction_rules(archived_obstructions(spark, data_dir, *columns))
