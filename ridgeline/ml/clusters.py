"""Cluster sites into roof types by area, plane count, mean pitch and obstruction count."""

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
    transform,
)

from ridgeline.functions.lists import length, sum_values
from ridgeline.functions.values import number
from ridgeline.operators.columns import evaluate_once, alias_columns
from ridgeline.plans.entities import (
    plane_count,
    positive_area,
    raw_field,
    raw_planes,
    filter_supported_versions,
)
from ridgeline.runtime.scratch import checkpoint, fresh_folder
from ridgeline.schema import OBSTRUCTIONS
from ridgeline.sources.sinks import write_parquet
from ridgeline.sources.tables import DocumentTable, archive

FEATURES = ("log_planes", "log_area", "mean_pitch", "log_obstructions")


@dataclass(frozen=True)
class RoofClusteringResult:
    """The saved cluster assignment of each site, and the center and size of each cluster."""

    sites: DataFrame
    clusters: DataFrame


def cluster_sites(
    table: DocumentTable, output_dir: str, num_clusters: int = 6
) -> RoofClusteringResult:
    """Run k-means on the standardised features, and write `sites` and `clusters`.

    Sites with no positive area or no pitch are excluded. Centers are reported in unstandardised
    feature units.
    """
    features_df = checkpoint(
        _extract_site_features(
            filter_supported_versions(table.read("area", "pitch", "obstruction_id"))
        )
    )
    sites = write_parquet(
        _assign_clusters(features_df, num_clusters), output_dir, "sites"
    )
    centers = sites.groupBy("cluster_no").agg(
        count("*").alias("documents"), *(avg(name).alias(name) for name in FEATURES)
    )
    return RoofClusteringResult(sites, write_parquet(centers, output_dir, "clusters"))


def roof_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived site with its four features and one of six roof type clusters."""
    return cluster_sites(archive(spark, data_dir), fresh_folder(spark, "learned")).sites


def _extract_site_features(documents: DataFrame) -> DataFrame:
    pitches = array_compact(transform(raw_field("pitch", raw_planes()), number))
    df = evaluate_once(documents, pitches=pitches, area=positive_area())
    pitch_count = length(col("pitches"))
    return df.filter((col("area") > 0) & (pitch_count > 0)).select(
        "doc_key",
        *alias_columns(
            log_planes=ln(plane_count()),
            log_area=ln("area"),
            mean_pitch=sum_values(col("pitches"), lambda pitch: pitch) / pitch_count,
            log_obstructions=log1p(length(col(OBSTRUCTIONS))),
        ),
    )


def _assign_clusters(features_df: DataFrame, num_clusters: int) -> DataFrame:
    site_count, *stats = features_df.agg(
        count("*"), *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    if site_count < 2:
        return features_df.withColumn("cluster_no", lit(0))
    scaled_cols = [
        (col(name) - mean) / stddev if 0 < stddev < math.inf else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]
    vectors = features_df.withColumn("features", array_to_vector(array(*scaled_cols)))
    # The default solver fails when there are fewer distinct sites than clusters.
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="cluster_no",
        solver="row",
        maxIter=50,
        tol=0.01,
        seed=0,
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")
