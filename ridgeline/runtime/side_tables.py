"""Side inputs: tables of any size that every task in a job reads in full."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from ridgeline.runtime.filesystem import Location, arrow_filesystem
from ridgeline.runtime.scratch import staging_folder
from ridgeline.runtime.session import max_broadcast_bytes


@dataclass(frozen=True)
class SideTable:
    """Parquet files, as in-memory bytes or scratch directory URIs, and their total row count."""

    files: Sequence[bytes | str]
    rows: int

    def batches(self, rows: int = 4096) -> Iterator[pa.RecordBatch]:
        """Stream all rows inside a task, decoding one record batch at a time."""
        for file in self.files:
            is_uri = isinstance(file, str)
            filesystem, source = (
                arrow_filesystem(file) if is_uri else (None, pa.py_buffer(file))
            )
            with pq.ParquetFile(
                source, filesystem=filesystem, buffer_size=2**20
            ) as parquet_file:
                yield from parquet_file.iter_batches(rows, use_threads=False)


@contextmanager
def side_table(rows: DataFrame) -> Iterator[SideTable]:
    """Yield `rows` as a `SideTable` for tasks that run inside the `with` block.

    The rows are staged as Parquet in the scratch directory. If the total file size is within the
    broadcast threshold, the contents are serialized with the tasks. Otherwise each task streams the
    files from storage, and the driver never loads them.
    """
    spark = rows.sparkSession
    with staging_folder(spark) as staging_dir:
        write_metrics = Observation()
        rows.observe(write_metrics, count("*").alias("rows")).write.parquet(staging_dir)
        listing = Location(spark, staging_dir).files()
        file_sizes = {
            name: size for name, _, size in listing if name.endswith(".parquet")
        }
        can_broadcast = sum(file_sizes.values()) <= max_broadcast_bytes(spark)
        files = (
            Location(spark, f"{staging_dir}/{name}") for name in sorted(file_sizes)
        )
        sources = [file.read_bytes() if can_broadcast else file.uri() for file in files]
        yield SideTable(sources, write_metrics.get["rows"])
