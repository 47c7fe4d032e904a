"""Intermediate results, stored in the shared scratch directory to survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ridgeline.runtime.filesystem import Location
from ridgeline.schema import MAX_ENTRIES

CHECKPOINT_DIR = "spark.checkpoint.dir"

_ROWS_PER_READ = 4096
_ENTRIES_PER_READ = 2**21


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory configured by `spark.checkpoint.dir`.

    If unset, a local session uses a temporary directory that is deleted when Python exits. On a
    cluster that directory would not be shared, so the setting is required.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="ridgeline-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def fresh_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to reliable storage and return the checkpointed DataFrame."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer whose output is readable in bounded memory, even with large maps.

    Spark decodes thousands of rows per batch regardless of size, but never more than one row group.
    """
    max_entries_per_row = sum(
        field.metadata.get(MAX_ENTRIES, 0) for field in rows.schema
    )
    writer = rows.write.format("parquet")
    if max_entries_per_row * _ROWS_PER_READ <= _ENTRIES_PER_READ:
        return writer
    return writer.option(
        "parquet.block.row.count.limit", _ENTRIES_PER_READ // max_entries_per_row + 1
    )


def stage_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet table and read it back, enabling column pruning."""
    parquet_writer(rows).save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique directory path for temporary tables and delete it on exit."""
    staging_dir = fresh_folder(spark, "staging")
    try:
        yield staging_dir
    finally:
        Location(spark, staging_dir).remove()
