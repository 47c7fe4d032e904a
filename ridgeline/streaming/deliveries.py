"""Streaming jobs that update tables from individual feed deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, struct, when

from ridgeline.functions.angles import RECOMMENDED_RANGES, AngleRange
from ridgeline.functions.values import is_supported
from ridgeline.jobs.refresh import get_newer_records
from ridgeline.operators.columns import alias_columns
from ridgeline.operators.joins import lookup_join, measured
from ridgeline.operators.ordered import last_per_key
from ridgeline.plans.entities import (
    created_at,
    field,
    plane_count,
    plane_list,
    positive_area,
    filter_supported_versions,
)
from ridgeline.plans.orientation import needs_correction, get_latest_per_installation
from ridgeline.runtime.scratch import fresh_folder
from ridgeline.sources.store import Batch
from ridgeline.sources.tables import DocumentTable, archive, feed
from ridgeline.streaming.runner import FeedJob, cached, deduplicate_deliveries


class CorrectedPlanes(FeedJob):
    """Writes each delivered plane with its raw and corrected angles."""

    TABLE, SET_ASIDE = "corrected_planes", "set_aside"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        ranges: Mapping[str, AngleRange] = RECOMMENDED_RANGES,
    ):
        super().__init__(spark, output_dir)
        self.ranges = ranges

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Only quarantined deliveries carry the full document through the shuffle.
        supported = is_supported(col("version"))
        planes = when(supported, plane_list("plane_id", "material", "pitch", "azimuth"))
        payload = when(~supported, struct(*stream.columns))
        return deduplicate_deliveries(
            stream.select("delivery_id", *alias_columns(planes=planes, whole=payload))
        )

    def write(self, rows: DataFrame, batch: Batch) -> None:
        key_columns = ("delivery_id", "building_no", "plane_no")
        corrected_df = rows.select("delivery_id", inline("planes")).select(
            *key_columns,
            "plane_id",
            "material",
            *(col(angle).alias(f"raw_{angle}") for angle in self.ranges),
            *(
                bounds.clamp(col(angle)).alias(angle)
                for angle, bounds in self.ranges.items()
            ),
            needs_correction(self.ranges).alias("corrected"),
        )
        unsupported_df = rows.filter(col("whole").isNotNull()).select("whole.*")
        with cached(rows):
            batch.append(self.TABLE, corrected_df)
            batch.append(self.SET_ASIDE, unsupported_df)

    def set_aside(self) -> DataFrame:
        """Return the deliveries quarantined for an unsupported version, in full for replay."""
        return self.store.read(self.SET_ASIDE)


class CurrentModels(FeedJob):
    """Maintains the latest full document for each installation.

    A duplicate or stale delivery never replaces the stored one, so no streaming state is needed.
    """

    TABLE = "current_models"

    def prepare(self, stream: DataFrame) -> DataFrame:
        df = filter_supported_versions(stream).select(
            field("installation_id"), created_at(), plane_count(), "*"
        )
        return df.filter(col("installation_id").isNotNull())

    def write(self, rows: DataFrame, batch: Batch) -> None:
        key = "installation_id"
        order_by = ("created_at", "delivery_id")
        if self.store.has(self.TABLE):
            latest_df = get_newer_records(self.store, self.TABLE, rows, key, order_by)
        else:
            latest_df = last_per_key(rows, [key], order_by)
        batch.upsert(self.TABLE, latest_df, key)


class AreaChanges(FeedJob):
    """Compares each delivery's roof area with its installation's latest archived document."""

    TABLE = "area_changes"
    PARTS = ("area",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        archive_table: DocumentTable,
        tolerance: float = 0.1,
    ):
        super().__init__(spark, output_dir)
        self.tolerance = tolerance
        # Reduce the archive to one row per installation once at startup, not per micro-batch.
        documents_df = filter_supported_versions(archive_table.read(*self.PARTS))
        self._baseline, self._baseline_bytes = measured(
            get_latest_per_installation(documents_df, positive_area().alias("old_area"))
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        area = positive_area().alias("new_area")
        df = filter_supported_versions(stream).select(
            "delivery_id", field("installation_id"), area
        )
        return deduplicate_deliveries(df)

    def write(self, rows: DataFrame, batch: Batch) -> None:
        rows = lookup_join(
            rows, self._baseline, ["installation_id"], "left", self._baseline_bytes
        )
        old_area = col("old_area")
        new_area = col("new_area")
        status = (
            when(col("doc_key").isNull(), "no_baseline")
            .when(F.abs(new_area - old_area) > old_area * self.tolerance, "changed")
            .otherwise("steady")
        )
        result_df = rows.select(
            "delivery_id", "doc_key", old_area, new_area, status.alias("status")
        )
        batch.append(self.TABLE, result_df)


def stream_corrected_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planes of deduplicated feed deliveries, with corrected angles."""
    return CorrectedPlanes(spark, fresh_folder(spark, "stream")).follow(
        feed(spark, data_dir)
    )


def stream_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery for each installation, handling late and duplicate saves."""
    current_df = CurrentModels(spark, fresh_folder(spark, "stream")).follow(
        feed(spark, data_dir)
    )
    return current_df.select(
        "installation_id", "delivery_id", field("document_id"), "created_at", "planes"
    )


def stream_area_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries whose roof area differs by over 10% from the installation's archived area."""
    job = AreaChanges(spark, fresh_folder(spark, "stream"), archive(spark, data_dir))
    return job.follow(feed(spark, data_dir))
