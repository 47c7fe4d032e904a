"""Profile the archive before cleaning: versions, missing or unparseable values, and fan-out."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    transform,
)

from ridgeline.functions.lists import (
    sum_counts,
    count_where,
    is_non_empty,
    length,
    members,
)
from ridgeline.functions.values import is_null_marker, is_supported, is_unreadable
from ridgeline.operators.columns import evaluate_once, alias_columns
from ridgeline.plans.entities import (
    EDGE_COUNT_PARTS,
    PLANE_LISTS,
    archived,
    fan_out,
    field,
    raw_field,
    raw_planes,
)
from ridgeline.runtime.scratch import checkpoint
from ridgeline.schema import FIELDS, PLANES, FieldKind
from ridgeline.sources.tables import archive

MEASURES = ("area", "pitch", "azimuth", "total_roof_area", "radius")
TEXT_FIELDS = ("plane_id", "material", "obstruction_id", "shape", "feature")


def raw_values(documents: DataFrame, *field_names: str) -> DataFrame:
    """Return one row per document and field, with `field_name` and an array of `raw_values`."""

    def build_field_struct(name: str) -> Column:
        parent_path = FIELDS[name].owner
        values = raw_field(
            name, raw_planes() if parent_path == PLANES else members(col(parent_path))
        )
        return struct(
            *alias_columns(
                field_name=lit(name),
                is_measure=lit(FIELDS[name].kind is FieldKind.MEASURE),
                raw_values=values,
            )
        )

    return documents.select("*", inline(array(*map(build_field_struct, field_names))))


def profile_versions(documents: DataFrame) -> DataFrame:
    """Return support status, usage counts and first and last received times per raw version."""
    return documents.groupBy("version").agg(
        *alias_columns(
            supported=is_supported(col("version")),
            documents=count("*"),
            installations=count_distinct(field("installation_id")),
            first_received_at=F.min("received_at"),
            last_received_at=F.max("received_at"),
        )
    )


def profile_missing_values(documents: DataFrame) -> DataFrame:
    """Count null, null-marker, unparseable and usable values per version and field."""
    values = raw_values(documents, *MEASURES, *TEXT_FIELDS).withColumn(
        "raw", explode("raw_values")
    )
    raw = col("raw")
    counts = values.groupBy("version", "field_name").agg(
        *alias_columns(
            members=count("*"),
            null_values=count_if(raw.isNull()),
            marker_values=count_if(is_null_marker(raw)),
            unreadable_values=count_if(col("is_measure") & is_unreadable(raw)),
        )
    )
    unusable_count = (
        col("null_values") + col("marker_values") + col("unreadable_values")
    )
    return counts.withColumn("usable_values", col("members") - unusable_count)


def find_unparseable_measures(documents: DataFrame) -> DataFrame:
    """Return each unparseable value of a numeric field, with its counts and first document."""
    values = raw_values(documents, *MEASURES).withColumn(
        "raw_value", explode("raw_values")
    )
    return (
        values.filter(is_unreadable(col("raw_value")))
        .groupBy("field_name", "raw_value")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("doc_key").alias("documents"),
            F.min("doc_key").alias("first_doc_key"),
        )
    )


def profile_child_lists(documents: DataFrame) -> DataFrame:
    """Count null, empty and non-empty arrays per child list, for each document that has planes."""
    array_fields = {
        "exterior_edges": "outline",
        "interior_rings": "holes",
        "penetrations": "penetrations",
    }
    rows = evaluate_once(documents, planes=raw_planes()).filter(
        is_non_empty(col("planes"))
    )

    def profile_array(list_name: str, field_name: str) -> Column:
        sizes = transform(raw_field(field_name, col("planes")), array_size)
        return struct(
            *alias_columns(
                list_name=lit(list_name),
                null_lists=count_where(sizes, isnull),
                empty_lists=count_where(sizes, lambda size: size == 0),
                filled_lists=count_where(sizes, lambda size: size > 0),
            )
        )

    rows = rows.select(
        "doc_key",
        inline(array(*(profile_array(*entry) for entry in array_fields.items()))),
    )
    all_present = col("null_lists") == 0
    all_non_empty = all_present & (col("empty_lists") == 0)
    return rows.withColumns({"all_present": all_present, "all_filled": all_non_empty})


def rank_by_fan_out(documents: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the documents with the most wide plane table rows, and their share of the total."""

    def compute_fan_out(plane: Column) -> Column:
        return fan_out(*(raw_field(name, plane) for name in PLANE_LISTS))

    fan_outs = col("fan_outs")
    sizes = evaluate_once(documents, fan_outs=transform(raw_planes(), compute_fan_out))
    sizes = checkpoint(
        sizes.filter(is_non_empty(fan_outs)).select(
            "doc_key",
            length(fan_outs).cast("long").alias("planes"),
            sum_counts(fan_outs, lambda row_count: row_count).alias("wide_rows"),
            array_max(fan_outs).alias("largest_fanout"),
        )
    )
    sort_keys = [desc("wide_rows"), "doc_key"]
    top_documents = sizes.orderBy(*sort_keys).limit(top_n)
    # The unpartitioned window is safe: it processes at most `top_n` rows.
    rank = row_number().over(Window.orderBy(*sort_keys))
    share = col("wide_rows") / sizes.select(F.sum("wide_rows")).scalar()
    return top_documents.select(rank.alias("place"), "*", share.alias("share"))


def distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive's format versions with their usage counts and date ranges."""
    return profile_versions(archive(spark, data_dir).read())


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived values that are null after cleaning, by reason."""
    return profile_missing_values(
        archive(spark, data_dir).read(*MEASURES, *TEXT_FIELDS)
    )


def unreadable_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-numeric area, angle and radius values so they can be reported to data producers."""
    return find_unparseable_measures(archived(spark, data_dir, *MEASURES))


def complete_lists_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all planes in each document have outline, hole and penetration arrays."""
    parts = ("outline.id", "holes.windingDirection", "penetrations.id")
    return profile_child_lists(archived(spark, data_dir, *parts))


def fanout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 documents by fan-out, which dominate the wide plane table's statistics."""
    return rank_by_fan_out(archived(spark, data_dir, *EDGE_COUNT_PARTS))
