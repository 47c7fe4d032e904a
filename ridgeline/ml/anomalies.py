"""Rank documents by how far they deviate from a typical site model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    cos,
    lit,
    ln,
    log1p,
    percentile_approx,
    radians,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from ridgeline.functions import geometry
from ridgeline.functions.lists import ElementFunction, count_where, length, sum_values
from ridgeline.functions.values import is_finite, number, positive
from ridgeline.operators.columns import alias_columns
from ridgeline.operators.ordered import OrderedGroups
from ridgeline.plans.entities import archived, plane_list, raw_penetrations
from ridgeline.runtime.scratch import checkpoint
from ridgeline.schema import BUILDINGS, OBSTRUCTIONS

PARTS = ("area", "pitch", "azimuth", "outline.start", "penetrations.id", "radius")

# Number of standard deviations between the 5th and 95th percentiles of a normal distribution.
_STDDEVS_PER_PERCENTILE_RANGE = 3.29

# Standard deviation floor for near-constant features, such as the fraction of invalid outlines.
_MIN_SCALE = 0.1


def extract_anomaly_features(documents: DataFrame) -> DataFrame:
    """Extract each document's features for anomaly scoring. Counts and sizes are log-transformed."""
    df = documents.withColumn("all", plane_list("area", "pitch", "azimuth", "outline"))
    planes = col("all")

    def fraction_where(condition: ElementFunction) -> Column:
        return try_divide(count_where(planes, condition), length(planes))

    def has_missing_measurement(plane: Column) -> Column:
        return (
            plane["area"].isNull() | plane["pitch"].isNull() | plane["azimuth"].isNull()
        )

    def compute_area_mismatch(plane: Column) -> Column:
        projected_area = plane["area"] * cos(radians(plane["pitch"]))
        return F.abs(
            ln(try_divide(projected_area, geometry.enclosed_area(plane["outline"])))
        )

    radii = transform(f"{OBSTRUCTIONS}.radius", number)
    return df.select(
        "doc_key",
        *alias_columns(
            buildings=log1p(length(col(BUILDINGS))),
            planes=log1p(length(planes)),
            penetrations=log1p(length(raw_penetrations())),
            obstructions=log1p(length(col(OBSTRUCTIONS))),
            area=log1p(sum_values(planes["area"], positive)),
            most_corners=log1p(array_max(transform(planes["outline"], length))),
            steepest_pitch=array_max(planes["pitch"]),
            largest_radius=log1p(array_max(radii)),
            area_mismatch=array_max(transform(planes, compute_area_mismatch)),
            missing_measures=fraction_where(has_missing_measurement),
            broken_outlines=fraction_where(
                lambda plane: ~geometry.is_sound(plane["outline"])
            ),
        ),
    )


def rank_anomalies(features_df: DataFrame) -> DataFrame:
    """Return each document's rank (`place`, most anomalous first), `score` and `main_reason`.

    Each feature's center and scale are estimated from percentiles, which are robust to outliers.
    The score is the Euclidean norm of the resulting z-scores, and the main reason is the feature
    that contributes most. Missing features contribute zero.
    """
    names = [name for name in features_df.columns if name != "doc_key"]
    finite_cols = {name: when(is_finite(col(name)), col(name)) for name in names}
    features_df = checkpoint(features_df).withColumns(finite_cols)
    stats = features_df.agg(
        *(percentile_approx(name, [0.05, 0.5, 0.95]) for name in names)
    ).first()

    deviations = []
    for name, percentiles in zip(names, stats):
        p05, median, p95 = percentiles or (0.0, 0.0, 0.0)
        scale = max((p95 - p05) / _STDDEVS_PER_PERCENTILE_RANGE, _MIN_SCALE)
        abs_z_score = coalesce(F.abs(col(name) - median) / scale, lit(0.0))
        deviations.append(struct(abs_z_score.alias("size"), lit(name).alias("trait")))

    scored = features_df.select(
        "doc_key", array(*deviations).alias("deviations")
    ).select(
        "doc_key",
        sqrt(sum_values(col("deviations.size"), lambda z: z * z)).alias("score"),
        array_max("deviations")["trait"].alias("main_reason"),
    )
    scored = scored.withColumns({"one": lit(1), "less_score": -col("score")})
    ranking = OrderedGroups(
        ["one"], ["less_score", "doc_key"], running_sum={"place": "one"}
    )
    return ranking.in_slices(scored).select("place", "doc_key", "score", "main_reason")


def score_unusual_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all archived documents by anomaly score for manual review."""
    return rank_anomalies(extract_anomaly_features(archived(spark, data_dir, *PARTS)))
