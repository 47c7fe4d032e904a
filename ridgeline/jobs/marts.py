"""Data marts derived from the archive for analytics and modeling."""

from pyspark.sql import DataFrame, SparkSession

from ridgeline.plans.entities import filter_supported_versions
from ridgeline.plans.features import SITE_FEATURE_PARTS, build_site_features
from ridgeline.plans.revisions import build_history
from ridgeline.runtime.scratch import fresh_folder
from ridgeline.sources.sinks import write_parquet
from ridgeline.sources.tables import DocumentTable, archive


def store_history(table: DocumentTable, output_dir: str) -> DataFrame:
    """Write `installation_history` as Parquet and read it back."""
    history = build_history(filter_supported_versions(table.read("plane_id")))
    return write_parquet(history, output_dir, "installation_history")


def store_site_features(table: DocumentTable, output_dir: str) -> DataFrame:
    """Write `site_features` as Parquet and read it back."""
    features = build_site_features(
        filter_supported_versions(table.read(*SITE_FEATURE_PARTS))
    )
    return write_parquet(features, output_dir, "site_features")


def installation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return installation revisions with validity periods and plane count changes."""
    return store_history(archive(spark, data_dir), fresh_folder(spark, "marts"))


def site_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row of engineered features per archived document."""
    return store_site_features(archive(spark, data_dir), fresh_folder(spark, "marts"))
