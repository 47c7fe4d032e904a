"""Incremental, restartable batch export with quarantine replay.

The three wide tables are stored as Parquet. Each row includes its `file_name`, its `landed_at` and
a map of its added fields. A batch commits its rows, quarantined files, processed-file entries and
catalog entries atomically. The catalog permanently assigns each added field to one column.
"""

import datetime
from collections.abc import Callable
from contextlib import suppress
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from ridgeline.functions.times import utc_month
from ridgeline.functions.values import SUPPORTED_VERSIONS
from ridgeline.jobs.export import (
    CATALOG_TABLE,
    QUARANTINE_TABLE,
    ExportOptions,
    staged_files,
)
from ridgeline.operators.columns import alias_columns, union_by_name
from ridgeline.operators.joins import semi_join_on_key
from ridgeline.operators.sparse import SparseField, expand_map_column
from ridgeline.plans import unlisted, wide
from ridgeline.runtime.parallel import run_in_parallel
from ridgeline.runtime.scratch import fresh_folder, stage_to_parquet, staging_folder
from ridgeline.sources.folder import list_folder, read_listed
from ridgeline.sources.ledger import PROCESSED, Ledger
from ridgeline.sources.parsing import rejected
from ridgeline.sources.store import Batch, TableStore
from ridgeline.sources.tables import FILES_SCHEMA, read_input_files

PreCommitHook = Callable[[datetime.date | None], None]

_LINEAGE_COLUMNS = ("file_name", "landed_at")
ROW_COUNT_TABLES = {
    "plane_rows": "mountingPlanes",
    "obstruction_rows": "obstructions",
    "polygon_rows": "buildingPolygon",
}


class StoredExport:
    """Export tables written in batches to a single output folder."""

    batches_until_compaction = 200

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        options: ExportOptions = ExportOptions(),
    ):
        self.store = TableStore(spark, output_dir)
        self.options = options

    def quarantine(self) -> DataFrame:
        """Return the currently quarantined files with their rejection reasons and content."""
        return self.store.read(QUARANTINE_TABLE)

    def table(self, name: str, under: str = "") -> DataFrame:
        """Return a wide table with a column per added field at or below the JSON Pointer `under`.

        Query planning is slow with thousands of columns, so request only the subtree you need; the
        rest of the catalog is then not collected to the driver. Use `store.read` to get all added
        fields as one map.
        """
        matches_prefix = concat("field_path", lit("/")).startswith(f"{under}/")
        catalog = self.store.read(CATALOG_TABLE).filter(matches_prefix)
        entries = unlisted.get_catalog_entries(catalog, name).orderBy("position")
        fields = [
            SparseField(entry.field_path, entry.column_name)
            for entry in entries.collect()
        ]
        return expand_map_column(self.store.read(name), unlisted.ADDED_FIELDS, fields)

    def report(self, *plane_columns: str) -> DataFrame:
        """Return each processed file's row count per table, and its `reason` if quarantined.

        `plane_columns` are document-level fields to include, read from the file's plane rows.
        """
        read = self.store.read
        extra_columns = {"mountingPlanes": plane_columns}
        sources = [
            read(PROCESSED).select(*_LINEAGE_COLUMNS),
            read(QUARANTINE_TABLE).select(*_LINEAGE_COLUMNS, "reason"),
            *(
                read(table).select(
                    *_LINEAGE_COLUMNS,
                    lit(1).alias(count_column),
                    *extra_columns.get(table, ()),
                )
                for count_column, table in ROW_COUNT_TABLES.items()
            ),
        ]
        value_aggs = [F.max(name).alias(name) for name in ("reason", *plane_columns)]
        count_aggs = [
            count(count_column).alias(count_column) for count_column in ROW_COUNT_TABLES
        ]
        return (
            union_by_name(sources)
            .groupBy(*_LINEAGE_COLUMNS)
            .agg(*value_aggs, *count_aggs)
        )

    def _export(
        self, files: DataFrame, write_table: Callable[[str, DataFrame], None]
    ) -> None:
        """Stage the files and call `write_table` in parallel with each table's new rows."""
        catalog = (
            self.store.read(CATALOG_TABLE) if self.store.has(CATALOG_TABLE) else None
        )
        metadata_columns = [name for name in files.columns if name != "content"]

        def build_rows(name: str) -> DataFrame:
            if name in wide.TABLES:
                return staged.flat(name, keep=_LINEAGE_COLUMNS)
            if name == CATALOG_TABLE:
                return staged.new_fields(catalog)
            return (
                rejected(staged.read())
                if name == QUARANTINE_TABLE
                else staged.read().select(metadata_columns)
            )

        with staged_files(files, self.options) as staged:
            tables = [*wide.TABLES, CATALOG_TABLE, QUARANTINE_TABLE, PROCESSED]
            run_in_parallel(
                staged.spark, lambda name: write_table(name, build_rows(name)), tables
            )


class IncrementalExport(StoredExport):
    """Append-only export. Each file is identified by its name and processed once."""

    @cached_property
    def _ledger(self) -> Ledger:
        return Ledger(self.store)

    def run(self, files: DataFrame, before_commit: PreCommitHook | None = None) -> int:
        """Export unprocessed files in one batch per landing month, oldest first.

        `before_commit` is called with each month once its rows are written; if it raises, that
        batch is aborted. Returns the number of batches.
        """
        resuming = self.store.has(PROCESSED)

        def read_files(pending: DataFrame, month_filter: Column) -> DataFrame:
            month_files = files.filter(month_filter)
            return (
                semi_join_on_key(month_files, pending, "file_name")
                if resuming
                else month_files
            )

        return self._run(files.select(*_LINEAGE_COLUMNS), read_files, before_commit)

    def run_folder(
        self, input_dir: str, before_commit: PreCommitHook | None = None
    ) -> int:
        """Export a folder's files as in `run`, without opening those already processed."""
        with staging_folder(self.store.spark) as listing_dir:
            listing = list_folder(self.store.spark, input_dir, listing_dir)
            return self._run(
                listing,
                lambda pending, _: read_listed(pending, input_dir),
                before_commit,
            )

    def add(self, files: DataFrame) -> None:
        """Export files that are known to be new, as one batch."""
        with self.store.batch() as batch:
            self.write(files, batch)

    def replay(self) -> None:
        """Reprocess quarantined files with the current options, releasing those now valid."""
        with self.store.batch() as batch:
            self.write(
                self.quarantine().select(*FILES_SCHEMA.names), batch, replaying=True
            )

    def write(self, files: DataFrame, batch: Batch, replaying: bool = False) -> None:
        """Write the files' rows to an open batch; a replay also overwrites the quarantine table."""

        def write_table(name: str, rows: DataFrame) -> None:
            if replaying and name == QUARANTINE_TABLE:
                batch.replace(name, rows)
            elif not (replaying and name == PROCESSED):
                batch.append(name, rows)

        self._export(files, write_table)

    def _run(
        self,
        listing: DataFrame,
        read_files: Callable[[DataFrame, Column], DataFrame],
        before_commit: PreCommitHook | None,
    ) -> int:
        """Export the new files in `listing`; `read_files` loads a month's files with content."""
        digests, new_files = self._ledger.compare(listing)
        if new_files is None:
            return 0
        with staging_folder(self.store.spark) as staging_dir:
            pending = (
                new_files
                if new_files is listing
                else stage_to_parquet(new_files, staging_dir)
            )
            month_filters = _build_month_filters(pending)
            for batch_no, (month, month_filter) in enumerate(month_filters.items(), 1):
                with self.store.batch() as batch:
                    self.write(
                        read_files(pending.filter(month_filter), month_filter), batch
                    )
                    if batch_no == len(month_filters):
                        self._ledger.write(digests, batch)
                    if before_commit:
                        before_commit(month)
                self.store.compact(from_batches=self.batches_until_compaction)
            if not self.store.has(PROCESSED):
                # Create empty tables so that reads succeed even if the first run has no files.
                self.add(read_files(pending, lit(False)))
        self._ledger.settle(digests)
        return len(month_filters)


def resumable_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in the last batch, resume the export, and report each file's status."""
    files = read_input_files(spark, data_dir)
    output_dir = fresh_folder(spark, "export")
    last_month = files.select(utc_month(F.max("landed_at"))).first()[0]

    def fail_on_last_batch(month: datetime.date | None) -> None:
        if month == last_month:
            raise InterruptedError

    with suppress(InterruptedError):
        IncrementalExport(spark, output_dir).run(files, fail_on_last_batch)
    resumed_export = IncrementalExport(spark, output_dir)
    resumed_export.run(files)
    status = when(col("reason").isNull(), "accepted").otherwise("rejected")
    return resumed_export.report().select(
        "file_name", status.alias("status"), *ROW_COUNT_TABLES
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landed files, replay rejected ones with v4 enabled, and report their outcomes."""
    output_dir = fresh_folder(spark, "export")
    initial_export = IncrementalExport(spark, output_dir)
    initial_export.add(read_input_files(spark, data_dir))
    quarantined = initial_export.quarantine().select(
        "file_name", col("reason").alias("first_reason")
    )

    v4_options = ExportOptions(versions=(*SUPPORTED_VERSIONS, "v4"))
    replay_export = IncrementalExport(spark, output_dir, v4_options)
    replay_export.replay()
    replay_report = replay_export.report().select(
        "file_name", *alias_columns(replay_reason="reason"), "plane_rows"
    )
    return quarantined.join(replay_report.hint("merge"), "file_name")


def _build_month_filters(files: DataFrame) -> dict[datetime.date | None, Column]:
    """Map each UTC landing month, oldest first, to a filter that selects its files.

    Each filter is a range predicate on `landed_at`, so pushdown lets a scan skip all other files.
    """
    landed_at = col("landed_at")
    micros = unix_micros(landed_at)
    month_ranges = files.groupBy(utc_month(landed_at).alias("month")).agg(
        F.min(micros), F.max(micros)
    )

    def build_range_filter(start: int | None, end: int | None) -> Column:
        if start is None:
            return landed_at.isNull()
        return landed_at.between(
            timestamp_micros(lit(start)), timestamp_micros(lit(end))
        )

    return {
        month: build_range_filter(start, end)
        for month, start, end in month_ranges.orderBy("month").collect()
    }
