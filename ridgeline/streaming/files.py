"""Streaming export that processes files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from ridgeline.functions.times import utc_day
from ridgeline.jobs.export import ExportOptions
from ridgeline.jobs.incremental import ROW_COUNT_TABLES, IncrementalExport
from ridgeline.operators.skew import repartition_small_scan
from ridgeline.runtime.scratch import fresh_folder
from ridgeline.sources.store import Batch
from ridgeline.sources.tables import stream_input_files
from ridgeline.streaming.runner import StreamJob


class FileExport(StreamJob):
    """Validates and flattens a stream of file rows into the tables of an `IncrementalExport`."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        options: ExportOptions = ExportOptions(),
    ):
        super().__init__(spark, output_dir)
        self.export = IncrementalExport(spark, output_dir, options)

    def write(self, rows: DataFrame, batch: Batch) -> None:
        self.export.write(repartition_small_scan(rows, "file_name"), batch)

    def read(self) -> DataFrame:
        """Count accepted files, rejected files and exported rows per UTC arrival day."""
        is_rejected = col("reason").isNotNull()
        by_day = self.export.report().groupBy(
            utc_day(col("landed_at")).alias("landed_day")
        )
        return by_day.agg(
            count_if(~is_rejected).alias("accepted_files"),
            count_if(is_rejected).alias("rejected_files"),
            *(
                F.sum(count_column).alias(count_column)
                for count_column in ROW_COUNT_TABLES
            ),
        )


def watch_folder(
    export: IncrementalExport, input_dir: str, interval: str
) -> StreamingQuery:
    """Poll a folder at `interval` (e.g. "1 minute") and export new files until stopped.

    Spark's file stream source skips some file names and all empty files, so a rate stream is used
    purely as a timer.
    """
    timer_df = export.store.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )

    def poll_folder(_batch_df: DataFrame, _epoch: int) -> None:
        export.run_folder(input_dir)

    writer = timer_df.writeStream.foreachBatch(poll_folder).trigger(
        processingTime=interval
    )
    return writer.option("checkpointLocation", f"{export.store.folder}/_clock").start()


def stream_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the input files as a stream and return daily file and row counts."""
    return FileExport(spark, fresh_folder(spark, "stream")).catch_up(
        stream_input_files(spark, data_dir)
    )
