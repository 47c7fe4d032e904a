"""Running aggregates over the feed. Each micro-batch upserts only the rows that changed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count_if,
    floor,
    lit,
    unix_micros,
    var_pop,
)

from ridgeline.functions.times import utc_day
from ridgeline.functions.values import holds, is_supported
from ridgeline.operators.columns import alias_columns
from ridgeline.operators.describe import sample_deviation
from ridgeline.plans.entities import (
    created_at,
    field,
    planes,
    filter_supported_versions,
)
from ridgeline.runtime.scratch import fresh_folder
from ridgeline.sources.store import Batch
from ridgeline.sources.tables import feed
from ridgeline.streaming.runner import FeedJob, cached, deduplicate_deliveries

_MICROSECOND = timedelta(microseconds=1)


class MaterialStats(FeedJob):
    """Maintains plane area statistics per material over all deliveries so far."""

    TABLE = "material_stats"
    PARTS = ("material", "area")
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        deliveries_df = deduplicate_deliveries(
            filter_supported_versions(stream).select("delivery_id", "siteModel")
        )
        count = F.count("area")
        min_area = F.min("area")
        max_area = F.max("area")
        aggregates = alias_columns(
            planes=F.count("*"),
            area_count=count,
            area_mean=avg("area"),
            area_std=sample_deviation(
                var_pop("area") * count, count, min_area, max_area
            ),
            area_min=min_area,
            area_max=max_area,
        )
        planes_df = planes(deliveries_df, *self.PARTS).dropna(subset="material")
        return planes_df.groupBy("material").agg(*aggregates)

    def write(self, rows: DataFrame, batch: Batch) -> None:
        batch.upsert(self.TABLE, rows, "material")


class DailyIntake(FeedJob):
    """Counts total, unsupported and late deliveries per UTC creation day."""

    TABLE = "daily_intake"
    PARTS = ("date_created",)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        late_after: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, output_dir)
        self.late_after = late_after

    def prepare(self, stream: DataFrame) -> DataFrame:
        saves_df = stream.select("delivery_id", "version", "received_at", created_at())
        delay_micros = unix_micros("received_at") - unix_micros("created_at")
        day = utc_day(col("created_at")).alias("created_day")
        by_day = deduplicate_deliveries(saves_df).groupBy(day)
        return by_day.agg(
            F.count("*").alias("deliveries"),
            count_if(~is_supported(col("version"))).alias("unsupported"),
            count_if(delay_micros > self.late_after // _MICROSECOND).alias("late"),
        )

    def write(self, rows: DataFrame, batch: Batch) -> None:
        batch.upsert(self.TABLE, rows, "created_day")


class EditSessions(FeedJob):
    """Sessionizes each installation's saves, ending a session after inactivity longer than `gap`.

    Spark's session windows would have to either drop late saves or emit all sessions on every
    trigger. Instead, sessions are stored per installation and UTC day, and a micro-batch upserts
    only the days it has saves for. Sessions that span midnight are merged on read.
    """

    TABLE = "edit_sessions"
    PARTS = ("date_created",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, output_dir)
        self._gap = gap // _MICROSECOND

    def prepare(self, stream: DataFrame) -> DataFrame:
        saves_df = stream.select(
            "delivery_id", field("installation_id"), created_at()
        ).dropna()
        return deduplicate_deliveries(saves_df)

    def write(self, rows: DataFrame, batch: Batch) -> None:
        day_key = concat_ws("/", utc_day(col("created_at")), "installation_id")
        session_columns = alias_columns(
            first_saved_at="created_at", last_saved_at="created_at", saves=lit(1)
        )
        # Saves in the same `gap`-sized time bucket share a session. Pre-aggregating them limits the
        # window in `_joined` to a few rows per day, however active an installation is.
        time_bucket = floor(unix_micros("created_at") / self._gap)
        keys = ["installation_day", "installation_id"]
        saves_df = rows.select(
            "installation_id",
            *alias_columns(installation_day=day_key, _part=time_bucket),
            *session_columns
        )
        with cached(rows):
            intervals_df = self._folded(saves_df, keys)
            if self.store.has(self.TABLE):
                intervals_df = intervals_df.unionByName(
                    self.store.lookup(self.TABLE, saves_df)
                )
            batch.upsert(
                self.TABLE, self._joined(intervals_df, keys), "installation_day"
            )

    def read(self) -> DataFrame:
        return self._joined(super().read(), ["installation_id"])

    def _joined(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Merge each key's intervals that overlap or are at most `gap` apart."""
        window = Window.partitionBy(*keys).orderBy("first_saved_at")
        prev_end = F.max("last_saved_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = unix_micros("first_saved_at") - unix_micros(prev_end)
        df = df.withColumn("_starts", holds(idle_micros > self._gap).cast("int"))
        return self._folded(df.withColumn("_part", F.sum("_starts").over(window)), keys)

    @staticmethod
    def _folded(df: DataFrame, keys: list[str]) -> DataFrame:
        aggregates = alias_columns(
            first_saved_at=F.min("first_saved_at"),
            last_saved_at=F.max("last_saved_at"),
            saves=F.sum("saves"),
        )
        return df.groupBy(*keys, "_part").agg(*aggregates).drop("_part")


def stream_material_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running plane area statistics per roof material over the feed."""
    return MaterialStats(spark, fresh_folder(spark, "stream")).follow(
        feed(spark, data_dir)
    )


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's deliveries, unsupported versions and late arrivals per creation day."""
    return DailyIntake(spark, fresh_folder(spark, "stream")).follow(
        feed(spark, data_dir)
    )


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each installation's edit sessions, which show how much rework a design takes."""
    return EditSessions(spark, fresh_folder(spark, "stream")).follow(
        feed(spark, data_dir)
    )
