"""Impute the materials, pitches and obstruction feature names missing from source documents.

Each job writes `predictions` for every plane or obstruction, and an `evaluation` on held-out
documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    avg,
    col,
    degrees,
    hypot,
    lower,
    trim,
    try_divide,
    when,
)

from ridgeline.functions import geometry
from ridgeline.functions.angles import VALID_PITCH_RANGE
from ridgeline.functions.lists import length
from ridgeline.functions.values import positive
from ridgeline.ml import learning
from ridgeline.ml.learning import TrainingResult, feature_vector, held_out
from ridgeline.operators.joins import lookup_join
from ridgeline.plans.entities import (
    OBSTRUCTION_KEY,
    PLANE_KEY,
    obstructions,
    planes,
    filter_supported_versions,
)
from ridgeline.runtime.scratch import checkpoint, fresh_folder
from ridgeline.sources.sinks import write_parquet
from ridgeline.sources.tables import DocumentTable, archive

_PLANE_VALUES = ("material", "pitch", "azimuth", "area", "total_roof_area")
_SHAPE_FEATURES = (
    "area",
    "total_roof_area",
    "corners",
    "footprint",
    "perimeter",
    "implied_pitch",
)


def learn_materials(table: DocumentTable, output_dir: str) -> TrainingResult:
    """Predict each plane's material from its measurements and outline."""
    features = feature_vector(["pitch", "azimuth", *_SHAPE_FEATURES])
    df = checkpoint(
        _extract_shape_features(table).select(
            *PLANE_KEY, "held_out", "material", features
        )
    )
    predictions = learning.classify(df, "material").drop("features")
    saved_df = write_parquet(predictions, output_dir, "predictions")
    return learning.publish_evaluation(
        saved_df, learning.accuracy_report(saved_df, "material"), output_dir
    )


def learn_pitches(table: DocumentTable, output_dir: str) -> TrainingResult:
    """Predict each plane's pitch from its outline and the mean pitch for its material."""
    shapes = checkpoint(_extract_shape_features(table))
    label = VALID_PITCH_RANGE.clamp(col("pitch"))
    by_material = learning.training_rows(shapes, "pitch").groupBy("material")
    df = lookup_join(shapes, by_material.agg(avg(label).alias("usual")), ["material"])
    df = df.select(
        *PLANE_KEY, "held_out", "pitch", feature_vector(["usual", *_SHAPE_FEATURES])
    )
    predictions = learning.regress(df, "pitch", label).drop("features")
    predictions = predictions.withColumn(
        "predicted_pitch", VALID_PITCH_RANGE.clamp(col("predicted_pitch"))
    )
    saved_df = write_parquet(predictions, output_dir, "predictions")
    return learning.publish_evaluation(
        saved_df, learning.error_report(saved_df, "pitch"), output_dir
    )


def learn_obstruction_features(table: DocumentTable, output_dir: str) -> TrainingResult:
    """Predict each obstruction's feature name from its shape, radius, center and ring."""
    value_cols = ("feature", "shape", "radius", "center_x", "center_y")
    documents = filter_supported_versions(table.read(*value_cols, "ring.start"))
    df = obstructions(documents, *OBSTRUCTION_KEY, *value_cols, "ring")
    df = df.withColumns(_ring_features(col("ring")))
    shape = lower(trim("shape"))
    input_cols = [
        when(shape == "ring", 0).when(shape == "circle", 1),
        "radius",
        hypot("center_x", "center_y"),
        "corners",
        "footprint",
        "perimeter",
        try_divide("footprint", F.pow("perimeter", 2)),
    ]
    df = df.select(
        *OBSTRUCTION_KEY, held_out(), "feature", "shape", feature_vector(input_cols)
    )
    predictions = learning.classify(checkpoint(df), "feature").drop("features")
    saved_df = write_parquet(predictions, output_dir, "predictions")
    evaluation = learning.accuracy_report(saved_df, "feature", strata=["shape"])
    return learning.publish_evaluation(saved_df, evaluation, output_dir)


def predict_roof_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the material of every archived plane from its geometry."""
    return learn_materials(
        archive(spark, data_dir), fresh_folder(spark, "learned")
    ).predictions


def predict_pitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the pitch of every archived plane from its material and shape."""
    return learn_pitches(
        archive(spark, data_dir), fresh_folder(spark, "learned")
    ).predictions


def predict_obstruction_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the feature name of every archived obstruction from its shape and size."""
    result = learn_obstruction_features(
        archive(spark, data_dir), fresh_folder(spark, "learned")
    )
    return result.predictions.drop("shape")


def _ring_features(ring: Column) -> dict[str, Column]:
    return {
        "corners": length(ring),
        "footprint": geometry.enclosed_area(ring),
        "perimeter": geometry.perimeter(ring),
    }


def _extract_shape_features(table: DocumentTable) -> DataFrame:
    documents = filter_supported_versions(table.read(*_PLANE_VALUES, "outline.start"))
    df = planes(documents, *PLANE_KEY, *_PLANE_VALUES, "outline")
    df = df.withColumns(_ring_features(col("outline"))).drop("outline")
    # A plane's footprint (its horizontal projection) equals its area times cos(pitch).
    cos_pitch = col("footprint") / positive(col("area"))
    implied_pitch = when(cos_pitch >= 1, 0.0).otherwise(degrees(acos(cos_pitch)))
    return df.select("*", held_out(), implied_pitch.alias("implied_pitch"))
