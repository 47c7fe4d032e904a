"""Parquet tables that are updated in atomic batches and stay readable if a job is interrupted.

Batch N of a table is stored in `<table>/batch=N`. It becomes visible only once `_commits/N.json`
exists, and that single commit file covers every table in the batch. An interrupted job therefore
leaves the tables unchanged and rewrites batch N on restart. Only one job may write to a folder at
a time.

Rows of a keyed table carry a bucket ID, which is a hash of their key. After a full load or
compaction, each bucket is in a single file, and lookups use dictionary filtering to skip row groups
that contain none of the requested buckets.

The last few commits are retained for readers that still use them. A batch folder that no retained
commit references is deleted by the run that wrote it. Folders from earlier runs are not deleted,
only listed by `obsolete`.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, pmod
from pyspark.sql.types import StructType

from ridgeline.operators.columns import union_by_name
from ridgeline.operators.joins import lookup_join, measured
from ridgeline.runtime.filesystem import Location
from ridgeline.runtime.session import retained_commits
from ridgeline.schema import merge_types
from ridgeline.sources.sinks import marker_path, write_parquet

_BUCKET_COLUMN = "_slot"
_NUM_BUCKETS = 2**14
_TOMBSTONE_COLUMN = "_withdrawn"

# Per output folder, the (table, batch number) pairs that this process created and may delete.
_CREATED: dict[str, set[tuple[str, int]]] = defaultdict(set)


class Batch:
    """A set of writes published atomically by one commit."""

    def __init__(self, folder: str, number: int, tables: dict):
        self._folder = folder
        self.number = number
        self.tables = dict(tables)
        self.created: set[str] = set()

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, merge new fields into its schema, and return the written rows."""
        return self._write(name, rows, None, self.tables.get(name))

    def upsert(
        self, name: str, rows: DataFrame, key: str, withdrawn: DataFrame | None = None
    ) -> DataFrame:
        """Upsert rows, superseding all earlier rows with the same key without rewriting any files.

        Keys in `withdrawn` get a tombstone, which deletes their earlier rows even if there are no
        new rows for them.
        """
        if withdrawn is not None:
            rows = union_by_name(
                [rows, withdrawn.select(key, lit(True).alias(_TOMBSTONE_COLUMN))]
            )
        return self._write(name, rows, key, self.tables.get(name))

    def replace(self, name: str, rows: DataFrame, key: str | None = None) -> DataFrame:
        """Overwrite the table with `rows`; `key` is the key column for any later upserts."""
        return self._write(
            name, rows.repartition(_hash_bucket(key)) if key else rows, key, None
        )

    def fold(self, name: str, rows: DataFrame, kept: int) -> None:
        """Replace all but the first `kept` batches of an unkeyed table with `rows`."""
        metadata = self.tables[name]
        earlier = {**metadata, "batches": metadata["batches"][:kept]}
        self._write(name, rows.hint("rebalance"), None, earlier)

    def _write(
        self, name: str, rows: DataFrame, key: str | None, earlier: dict | None
    ) -> DataFrame:
        if earlier and earlier["key"] != key:
            raise ValueError(f"{self._folder}/{name} is kept by another kind of job")
        path_parts = f"{self._folder}/{name}", f"batch={self.number}"
        paths = "/".join(path_parts), marker_path(*path_parts)
        if not any(Location(rows.sparkSession, path).exists() for path in paths):
            self.created.add(name)
        output_df = rows.withColumn(_BUCKET_COLUMN, _hash_bucket(key)) if key else rows
        written_df = write_parquet(output_df, *path_parts)
        batches, schema = [self.number], written_df.schema
        if earlier:
            batches = earlier["batches"] + batches
            schema = merge_types(StructType.fromJson(earlier["schema"]), schema)
        self.tables[name] = {
            "key": key,
            "batches": batches,
            "schema": schema.jsonValue(),
        }
        return _drop_internal_columns(written_df)


class TableStore:
    """The tables in one output folder, as of its latest commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._number = -1
        self._commit = {"tables": {}, "epoch": -1}
        self._created = _CREATED[folder]

    def has(self, name: str) -> bool:
        """Return whether the table exists in the latest commit."""
        return name in self._last_commit()["tables"]

    def has_epoch(self, epoch: int) -> bool:
        """Return whether this micro-batch of the folder's stream has been committed."""
        return epoch <= self._last_commit()["epoch"]

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of a table, unaffected by later commits.

        The snapshot stays readable for as long as its commit is retained.

        Superseded rows are filtered out by joining on the upserted keys. The first batch is usually
        by far the largest, and is not shuffled as long as there are few upserted keys.
        """
        df, metadata = self._scan(name)
        key, (base_batch, *delta_batches) = metadata["key"], metadata["batches"]
        if key and delta_batches:
            updates_by_key = df.filter(col("batch") > base_batch).groupBy(key)
            df = lookup_join(
                df, updates_by_key.agg(F.max("batch").alias("_latest")), [key]
            )
            df = df.filter(col("batch") == coalesce("_latest", "batch"))
        return _drop_internal_columns(df)

    def lookup(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the current rows of a keyed table whose key appears in `keys_df`."""
        df, metadata = self._scan(name)
        key = metadata["key"]
        distinct_keys_df, size_bytes = measured(keys_df.select(key).distinct())
        buckets = distinct_keys_df.agg(collect_set(_hash_bucket(key))).first()[0]
        if len(buckets) < _NUM_BUCKETS // 2:
            df = df.filter(
                f"{_BUCKET_COLUMN} IN ({', '.join(map(str, buckets or [-1]))})"
            )
        df = lookup_join(df, distinct_keys_df, [key], "inner", size_bytes)
        df = df.withColumn("_latest", F.max("batch").over(Window.partitionBy(key)))
        return _drop_internal_columns(df.filter(col("batch") == col("_latest")))

    def compact(self, from_batches: int = 2) -> None:
        """Compact every table that has at least `from_batches` batches.

        A keyed table is rewritten as a single batch. In an unkeyed table, an old batch is skipped
        while it spans more commits than all later batches combined, so each row is rewritten only a
        logarithmic number of times.
        """
        for name, metadata in self._last_commit()["tables"].items():
            if len(metadata["batches"]) < max(from_batches, 2):
                continue
            with self.batch() as batch:
                if metadata["key"]:
                    batch.replace(name, self.read(name), metadata["key"])
                else:
                    kept = _settled(metadata["batches"])
                    recent_df = self._scan(name)[0].filter(
                        col("batch") >= metadata["batches"][kept]
                    )
                    batch.fold(name, recent_df.drop("batch"), kept)

    @contextmanager
    def batch(self, epoch: int | None = None) -> Iterator[Batch]:
        """Stage writes and commit them atomically if the `with` block exits without an error."""
        last_commit = self._last_commit()
        batch = Batch(self.folder, self._number + 1, last_commit["tables"])
        yield batch
        commit = {
            "tables": batch.tables,
            "epoch": last_commit["epoch"] if epoch is None else epoch,
        }
        self._commit_file(batch.number).create_text(json.dumps(commit))
        self._number, self._commit = batch.number, commit
        self._created |= {(name, batch.number) for name in batch.created}
        self._expire()

    def obsolete(self) -> list[str]:
        """List the batch folders that no retained commit references and that are safe to delete."""
        stored_batches = [
            (name, int(match[1]))
            for name in self._last_commit()["tables"]
            for entry in Location(self.spark, f"{self.folder}/{name}").names()
            if (match := re.fullmatch(r"batch=(\d+)", entry))
        ]
        return [
            f"{self.folder}/{name}/batch={n}"
            for name, n in self._unretained(stored_batches)
        ]

    def _expire(self) -> None:
        for name, number in self._unretained(self._created):
            path_parts = f"{self.folder}/{name}", f"batch={number}"
            for path in ("/".join(path_parts), marker_path(*path_parts)):
                Location(self.spark, path).remove()
            self._created.remove((name, number))

    def _unretained(self, batches: Iterable[tuple[str, int]]) -> list[tuple[str, int]]:
        """Return the batches that no retained commit references.

        A batch removed from a table is never re-added, so only the oldest retained commit needs
        to be checked.
        """
        oldest = self._number - retained_commits(self.spark) + 1
        if oldest <= 0:
            return []
        tables = json.loads(self._commit_file(oldest).read_bytes())["tables"]
        live = {
            (name, number)
            for name, metadata in tables.items()
            for number in metadata["batches"]
        }
        return sorted(
            batch for batch in batches if batch[1] <= oldest and batch not in live
        )

    def _scan(self, name: str) -> tuple[DataFrame, dict]:
        metadata = self._last_commit()["tables"].get(name)
        if metadata is None:
            raise FileNotFoundError(
                f"No table {name} has been committed in {self.folder}"
            )
        root = f"{self.folder}/{name}"
        schema = StructType.fromJson(metadata["schema"]).add("batch", "long")
        paths = [f"{root}/batch={number}" for number in metadata["batches"]]
        return (
            self.spark.read.schema(schema).option("basePath", root).parquet(*paths),
            metadata,
        )

    def _last_commit(self) -> dict:
        # Commit numbers are contiguous, so exponential search finds the latest without a listing.
        number, step = self._number, 1
        while step:
            if self._commit_file(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._number:
            self._commit = json.loads(self._commit_file(number).read_bytes())
            self._number = number
        return self._commit

    def _commit_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.folder}/_commits/{number}.json")


def _drop_internal_columns(rows: DataFrame) -> DataFrame:
    if _TOMBSTONE_COLUMN in rows.columns:
        rows = rows.filter(col(_TOMBSTONE_COLUMN).isNull())
    return rows.drop("batch", "_latest", _BUCKET_COLUMN, _TOMBSTONE_COLUMN)


def _hash_bucket(key: str) -> Column:
    return pmod(F.hash(key), lit(_NUM_BUCKETS))


def _settled(batches: list[int]) -> int:
    """Count the leading batches that each span more commits than all later batches combined."""
    kept, previous = 0, -1
    while (
        kept < len(batches) - 2
        and batches[kept] - previous > batches[-1] - batches[kept]
    ):
        kept, previous = kept + 1, batches[kept]
    return kept
