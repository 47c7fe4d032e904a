"""Keep an export in sync with a folder whose files can be overwritten or deleted.

Tables are keyed by file name. Each run compares file checksums with the stored ones, flattens only
new or changed files, and deletes the old rows of changed or removed files, all in a single commit.
No other rows are rewritten until the tables are compacted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex, when

from ridgeline.jobs.export import CATALOG_TABLE, ExportOptions
from ridgeline.jobs.incremental import ROW_COUNT_TABLES, StoredExport
from ridgeline.operators.joins import semi_join_on_key
from ridgeline.runtime.scratch import checkpoint, staging_folder
from ridgeline.sources.folder import list_folder, read_listed
from ridgeline.sources.ledger import PROCESSED
from ridgeline.sources.tables import FILES_SCHEMA

_KEY_COLUMN = "file_name"


class SyncedExport(StoredExport):
    """An incremental export in one output folder whose rows always match a full refresh.

    A field stays in the catalog even after the last file containing it is removed.
    """

    batches_until_compaction = 30

    def run(self, files: DataFrame) -> DataFrame:
        """Sync the tables with `files`, a complete snapshot of the current source files.

        Returns each `file_name` in this run or the previous one with its `change_type`: "added",
        "removed", "changed" (content differs) or "unchanged". Writes nothing if there are no changes.
        """
        return self._run(
            files, lambda pending: semi_join_on_key(files, pending, _KEY_COLUMN)
        )

    def run_folder(self, input_dir: str) -> DataFrame:
        """Sync the tables with the files in a folder, as in `run`.

        Every file is read, because an overwrite may preserve size and modification time. If a file
        is deleted during the run before it is read, its rows are deleted too.
        """
        with staging_folder(self.store.spark) as listing_dir:
            listing = list_folder(self.store.spark, input_dir, listing_dir)

            def read_files(pending: DataFrame) -> DataFrame:
                return read_listed(
                    semi_join_on_key(listing, pending, _KEY_COLUMN),
                    input_dir,
                    may_vanish=True,
                )

            return self._run(
                read_listed(listing, input_dir, may_vanish=True), read_files
            )

    def replay(self) -> None:
        """Reprocess quarantined files with the current options and release those that pass."""
        quarantined = self.quarantine()
        self._commit(quarantined, withdrawn=quarantined)

    def _run(
        self, files: DataFrame, read_files: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not self.store.has(PROCESSED):
            self._commit(files)
            loaded_files = self.store.read(PROCESSED).select(_KEY_COLUMN)
            return checkpoint(loaded_files.withColumn("change_type", lit("added")))

        changes = checkpoint(
            _detect_changes(self.store.read(PROCESSED), _with_checksum(files))
        )
        has_change_type = col("change_type").isin
        if not changes.filter(~has_change_type("unchanged")).isEmpty():
            pending_files = read_files(
                changes.filter(has_change_type("added", "changed"))
            )
            self._commit(
                pending_files,
                withdrawn=changes.filter(has_change_type("changed", "removed")),
            )
        return changes

    def _commit(self, files: DataFrame, withdrawn: DataFrame | None = None) -> None:
        def write_table(name: str, df: DataFrame) -> None:
            if name == CATALOG_TABLE:
                batch.append(name, df)
            else:
                batch.upsert(name, df, _KEY_COLUMN, withdrawn)

        # Checksum the content actually exported, in case a file changes again during the run.
        with self.store.batch() as batch:
            self._export(_with_checksum(files), write_table)
        self.store.compact(from_batches=self.batches_until_compaction)


def sync_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Sync the export in `output_dir` with `input_dir` and return the `describe_changes` report."""
    export = SyncedExport(spark, output_dir, options)
    return describe_changes(export, export.run_folder(input_dir))


def describe_changes(export: SyncedExport, changes: DataFrame) -> DataFrame:
    """Join a run's changes with each file's current quarantine status, version and row counts."""
    file_status = export.report("version").withColumn(
        "quarantined", col("reason").isNotNull()
    )
    joined = changes.join(file_status.hint("merge"), _KEY_COLUMN, "left")
    return joined.select(
        _KEY_COLUMN, "change_type", "quarantined", "version", *ROW_COUNT_TABLES
    ).fillna({"quarantined": False, **dict.fromkeys(ROW_COUNT_TABLES, 0)})


def _with_checksum(files: DataFrame) -> DataFrame:
    checksum = unhex(sha2(coalesce("content", lit("")), 256))
    return files.select(*FILES_SCHEMA.names, checksum.alias("checksum"))


def _detect_changes(previous_files: DataFrame, current_files: DataFrame) -> DataFrame:
    old_checksum = col("before")
    new_checksum = col("now")
    joined = previous_files.select(_KEY_COLUMN, col("checksum").alias("before")).join(
        current_files.select(_KEY_COLUMN, col("checksum").alias("now")),
        _KEY_COLUMN,
        "full",
    )
    change_type = (
        when(old_checksum.isNull(), "added")
        .when(new_checksum.isNull(), "removed")
        .when(old_checksum != new_checksum, "changed")
        .otherwise("unchanged")
    )
    return joined.select(_KEY_COLUMN, change_type.alias("change_type"))
