"""Fast archive-wide summary statistics based on sketches and pre-aggregated counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring,
)

from ridgeline.functions.times import utc_day
from ridgeline.operators.describe import QUARTILES
from ridgeline.plans.entities import archived, archived_planes, field, plane_count
from ridgeline.runtime.scratch import checkpoint

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_BITS = 14


def estimate_quartiles(planes_df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate area, pitch and azimuth quartiles per material, within a relative `rank_error`."""
    values_df = planes_df.unpivot(
        "material", ["area", "pitch", "azimuth"], "measure", "value"
    )
    quartiles = percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    return (
        values_df.dropna()
        .groupBy("material", "measure")
        .agg(
            count("*").alias("value_count"),
            *(quartiles[idx].alias(name) for idx, name in enumerate(QUARTILES)),
        )
    )


def estimate_installations(planes_df: DataFrame) -> DataFrame:
    """Estimate distinct installations per material, by month received and overall ('all').

    The overall estimate merges the monthly sketches, so the planes are scanned only once.
    """
    month = substring(utc_day(col("received_at")).cast("string"), 1, len("YYYY-MM"))
    monthly_df = (
        planes_df.dropna(subset=["material", "installation_id"])
        .groupBy("material", month.alias("month"))
        .agg(
            count("*").alias("planes"),
            hll_sketch_agg("installation_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        monthly_df.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("material", "period")
        .agg(
            F.sum("planes").alias("planes"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("installations"),
        )
    )


def find_frequent_installations(
    documents_df: DataFrame, min_percent: float = 1.0
) -> DataFrame:
    """Find installations with at least `min_percent` of all planes that have an installation ID.

    Planes are counted within each document and pre-aggregated per task. This is cheap enough that
    `estimated_planes` is an exact count.
    """
    counts_df = documents_df.select(field("installation_id"), plane_count()).dropna()
    num_planes = col("estimated_planes")
    totals_df = checkpoint(
        counts_df.groupBy("installation_id").agg(
            F.sum("planes").alias("estimated_planes")
        )
    )
    totals_df = totals_df.withColumn(
        "total_planes", totals_df.select(F.sum(num_planes)).scalar()
    )
    return totals_df.filter(
        (num_planes > 0) & (num_planes * 100 >= col("total_planes") * min_percent)
    )


def approx_material_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quartiles of area, pitch and azimuth per material."""
    columns = ("material", "area", "pitch", "azimuth")
    return estimate_quartiles(archived_planes(spark, data_dir, *columns))


def approx_distinct_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct installation counts per material, by month and overall."""
    columns = ("material", "installation_id", "received_at")
    return estimate_installations(archived_planes(spark, data_dir, *columns))


def frequent_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report installations with 1% or more of all planes, such as catch-all accounts."""
    return find_frequent_installations(archived(spark, data_dir, "plane_id"))
