"""Read a folder of site files, one JSON document per file, regardless of file name.

Spark's built-in readers skip empty files and names such as "_a", ".a" or "a._COPYING_", and fail on
names containing a colon. Instead, the folder listing is written to a table and tasks read the files
through Arrow's file systems. Subfolders are ignored.
"""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ridgeline.runtime.filesystem import Location, arrow_filesystem
from ridgeline.runtime.scratch import fresh_folder, stage_to_parquet

PAGE_FILES = 100_000

_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "landed_at": pa.timestamp("us", "UTC"),
        "bytes": pa.int64(),
    }
)
_LISTING_SCHEMA = "file_name string, landed_at timestamp, bytes long"
_FILES_PER_TASK = 4096
_BYTES_PER_TASK = 128 * 2**20
_BYTES_PER_BATCH = 16 * 2**20


def read_folder(
    spark: SparkSession, input_dir: str, listing_dir: str | None = None
) -> DataFrame:
    """Read each file, including empty ones, as a row of `file_name`, `landed_at` and `content`."""
    return read_listed(list_folder(spark, input_dir, listing_dir), input_dir)


def list_folder(
    spark: SparkSession,
    input_dir: str,
    listing_dir: str | None = None,
    page: int = PAGE_FILES,
) -> DataFrame:
    """Snapshot the `file_name`, `landed_at` and `bytes` of the files currently in the folder.

    The listing is written to a new table in `listing_dir` (by default under the shared folder) so
    that all downstream steps see the same files. At most `page` entries are in memory at once.
    Mounted folders are listed in a task. Other folders are paginated on the driver with the Hadoop
    client, because Arrow's file systems return the whole listing at once.
    """
    folder = Location(spark, input_dir)
    table_path = listing_dir or fresh_folder(spark, "listing")
    if not folder.exists():
        raise FileNotFoundError(input_dir)
    if folder.uri().startswith("file:"):
        scan = partial(_list_mounted, arrow_filesystem(folder.uri())[1], page)
        return stage_to_parquet(
            spark.range(1, numPartitions=1).mapInArrow(scan, _LISTING_SCHEMA),
            table_path,
        )
    for batch in _paginate_files(folder.files(), page):
        page_df = spark.createDataFrame(pa.table(batch), _LISTING_SCHEMA)
        page_df.coalesce(1).write.parquet(table_path, mode="append")
    return spark.read.schema(_LISTING_SCHEMA).parquet(table_path)


def read_listed(
    listing_df: DataFrame, input_dir: str, may_vanish: bool = False
) -> DataFrame:
    """Read the `content` of each listed file, with up to a few thousand small files per task.

    A file deleted since it was listed fails the job, or is skipped if `may_vanish` is set.
    """
    spark = listing_df.sparkSession
    num_files, total_bytes = listing_df.agg(count("*"), F.sum("bytes")).first()
    min_partitions = math.ceil(
        num_files / _FILES_PER_TASK + (total_bytes or 0) / _BYTES_PER_TASK
    )
    num_partitions = max(
        min_partitions, min(num_files, spark.sparkContext.defaultParallelism), 1
    )
    files_df = listing_df.repartition(num_partitions, "file_name").mapInArrow(
        partial(_read_file_batches, Location(spark, input_dir).uri(), may_vanish),
        "file_name string, landed_at timestamp, content binary",
    )
    return files_df.withColumn("content", col("content").cast("string"))


def _paginate_files(
    files: Iterable[tuple[str, int, int]], page_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield file entries in batches of `page_size`. The last batch is smaller and may be empty."""
    files, page = iter(files), None
    while page is None or len(page) == page_size:
        page = pa.array(
            list(islice(files, page_size)), pa.struct(_LISTING_ARROW_SCHEMA)
        )
        yield pa.RecordBatch.from_struct_array(page)


def _list_mounted(
    root: str, page: int, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_files() -> Iterator[tuple[str, int, int]]:
        for entry in os.scandir(root):
            # A file may be deleted between the directory scan and the stat call.
            with suppress(FileNotFoundError):
                if entry.is_file():
                    yield entry.name, entry.stat().st_mtime_ns // 1000, entry.stat().st_size

    return _paginate_files(iter_files(), page)


def _read_file_batches(
    folder: str, may_vanish: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = arrow_filesystem(folder)

    def read_file(name: str) -> bytes | None:
        try:
            with fs.open_input_file(f"{root}/{name}") as file:
                return file.read()
        except FileNotFoundError:
            # If the executor cannot see the folder itself, fail instead of treating it as empty.
            if not may_vanish or fs.get_file_info(root).type != FileType.Directory:
                raise
            return None

    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, name in enumerate(batch["file_name"].to_pylist(), 1):
            contents.append(read_file(name))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                chunk = batch[end - len(contents) : end].select(
                    ["file_name", "landed_at"]
                )
                content_array = pa.array(contents, pa.binary())
                chunk = chunk.append_column("content", content_array)
                yield (
                    chunk.filter(content_array.is_valid())
                    if content_array.null_count
                    else chunk
                )
                contents, buffered_bytes = [], 0
