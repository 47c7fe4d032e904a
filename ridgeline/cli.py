"""The command line: one command per kind of job."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ridgeline.catalog import QUERIES
from ridgeline.functions.angles import RECOMMENDED_RANGES, AngleRange
from ridgeline.functions.values import SUPPORTED_VERSIONS
from ridgeline.jobs import (
    compaction,
    corrections,
    evolution,
    marts,
    rebuild,
    refresh,
    relational,
)
from ridgeline.jobs.export import ExportOptions, export_folder
from ridgeline.jobs.incremental import IncrementalExport
from ridgeline.jobs.records import RECORDS_TABLE, export_records
from ridgeline.jobs.sync import SyncedExport
from ridgeline.ml import clusters, imputation
from ridgeline.plans.entities import filter_supported_versions
from ridgeline.plans.open_schema import flatten_files
from ridgeline.runtime.scratch import staging_folder
from ridgeline.runtime.session import build_session
from ridgeline.sources.folder import read_folder
from ridgeline.sources.parsing import InvalidDocumentError
from ridgeline.sources.sinks import write_csv, write_json_lines, write_parquet
from ridgeline.sources.store import TableStore
from ridgeline.sources.tables import archive, feed
from ridgeline.streaming import deliveries, monitors
from ridgeline.streaming.files import watch_folder

Arguments = argparse.Namespace

_WRITERS = {"csv": write_csv, "json": write_json_lines, "parquet": write_parquet}

# Each takes the archive and an output folder, and returns the table to show.
_BUILD_JOBS = {
    "model": relational.load_model,
    "history": marts.store_history,
    "features": marts.store_site_features,
    "corrected": lambda table, out: corrections.write_corrections(
        filter_supported_versions(table.read()), out
    ),
    "materials": lambda table, out: imputation.learn_materials(table, out).evaluation,
    "pitches": lambda table, out: imputation.learn_pitches(table, out).evaluation,
    "obstructions": lambda table, out: imputation.learn_obstruction_features(
        table, out
    ).evaluation,
    "roof-types": lambda table, out: clusters.cluster_sites(table, out).clusters,
}
_REFRESH_TABLES = {
    "documents": refresh.CurrentDocuments,
    "planes": refresh.CurrentPlanes,
    "totals": refresh.MaterialTotals,
}
_STREAMING_JOBS = {
    "corrected-planes": deliveries.CorrectedPlanes,
    "current-models": deliveries.CurrentModels,
    "area-changes": deliveries.AreaChanges,
    "material-stats": monitors.MaterialStats,
    "daily-intake": monitors.DailyIntake,
    "edit-sessions": monitors.EditSessions,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show its result. Returns 1 if a strict run is stopped."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except InvalidDocumentError as stop:
        print(f"Stopped: {stop}", file=sys.stderr)
        return 1
    if result is None:
        print("Nothing has arrived yet.")
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    else:
        sys.stdout.writelines(f"{line}\n" for line in result)
    return 0


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn a folder of site files into CSV tables, statistics and corrected angles."""
    ranges = {angle: AngleRange(*getattr(args, angle)) for angle in RECOMMENDED_RANGES}
    options = _export_options(args, strict=args.strict, ranges=ranges)
    return export_folder(spark, args.input_dir, args.output_dir, options)


def _resume(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add the files not yet processed to a growing export."""
    export = IncrementalExport(spark, args.output_dir, _export_options(args))
    export.run_folder(args.input_dir)
    return export.quarantine().groupBy("reason").count()


def _replay(spark: SparkSession, args: Arguments) -> DataFrame:
    """Try a growing export's quarantined files again, as after adding a version."""
    export = IncrementalExport(spark, args.output_dir, _export_options(args))
    export.replay()
    return export.quarantine().groupBy("reason").count()


def _watch(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Export files as they land in a folder."""
    export = IncrementalExport(spark, args.output_dir, _export_options(args))
    if args.every:
        watch_folder(export, args.input_dir, args.every).awaitTermination()
    elif not export.run_folder(args.input_dir):
        return None
    return export.quarantine().groupBy("reason").count()


def _evolve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add new files to a growing export, write its tables as CSV, and list the added fields."""
    return evolution.evolve_folder(
        spark, args.input_dir, args.output_dir, _export_options(args)
    )


def _sync(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep an export true to a folder whose files get overwritten or withdrawn."""
    export = SyncedExport(spark, args.output_dir, _export_options(args))
    changes = export.run_folder(args.input_dir)
    if args.replay:
        export.replay()
    if args.csv:
        evolution.publish_csv_tables(export)
    return changes.groupBy("change_type").count()


def _obsolete(spark: SparkSession, args: Arguments) -> list[str]:
    """Name the batch folders of an output that are no longer needed, one per line."""
    return TableStore(spark, args.output_dir).obsolete()


def _rebuild(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn the tables of `build model` back into JSON documents."""
    return rebuild.rebuild(spark, args.model_dir, args.output_dir)


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store a folder of small JSON files as one nested Parquet table."""
    stored = compaction.compact_folder(spark, args.input_dir, args.output_dir)
    return compaction.count_members(stored)


def _flatten(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the records at any path of the files as a wide table named `records`."""
    with staging_folder(spark) as listing_dir:
        files = read_folder(spark, args.input_dir, listing_dir)
        if args.format == "csv":
            columns = export_records(
                files, args.output_dir, args.record_path, args.ancestors
            )
            return columns.select("column_name", "data_type", "pointer")
        records = flatten_files(files, args.record_path, args.ancestors)
        return _WRITERS[args.format](records, args.output_dir, RECORDS_TABLE)


def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Derive tables from the archive, or learn from it."""
    return _BUILD_JOBS[args.target](archive(spark, args.data_dir), args.output_dir)


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply the feed to a table of current data, loading it from the archive the first time."""
    table = _REFRESH_TABLES[args.target](spark, args.output_dir)
    table.refresh(archive(spark, args.data_dir), feed(spark, args.data_dir))
    return table.read()


def _follow(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a streaming job on the feed."""
    kind = _STREAMING_JOBS[args.target]
    if kind is deliveries.AreaChanges:
        job = kind(spark, args.output_dir, archive(spark, args.data_dir))
    else:
        job = kind(spark, args.output_dir)
    job.start(
        feed(spark, args.data_dir).stream(*job.PARTS), args.every
    ).awaitTermination()
    return job.read() if job.store.has_epoch(0) else None


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the queries that `list` names; with --output-dir, also write its result."""
    rows = QUERIES[args.target](spark, args.data_dir)
    return (
        _WRITERS[args.format](rows, args.output_dir, args.target)
        if args.output_dir
        else rows
    )


def _export_options(args: Arguments, **more: object) -> ExportOptions:
    fields = {"unlisted_fields": not args.listed_only, "keep_whole": args.keep_whole}
    return ExportOptions(versions=args.versions, **fields, **more)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridgeline", description="Spark jobs for roof site models."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *positional: str, targets: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        if targets:
            sub.add_argument(
                "target", choices=targets, metavar="NAME" if run is _query else None
            )
        for name in positional:
            sub.add_argument(name)
        return sub

    export = command(_export, "input_dir", "output_dir")
    resume = command(_resume, "input_dir", "output_dir")
    replay = command(_replay, "output_dir")
    watch = command(_watch, "input_dir", "output_dir")
    evolve = command(_evolve, "input_dir", "output_dir")
    sync = command(_sync, "input_dir", "output_dir")
    command(_obsolete, "output_dir")
    command(_rebuild, "model_dir", "output_dir")
    command(_compact, "input_dir", "output_dir")
    flatten = command(_flatten, "record_path", "input_dir", "output_dir")
    command(_build, "data_dir", "output_dir", targets=list(_BUILD_JOBS))
    command(_refresh, "data_dir", "output_dir", targets=list(_REFRESH_TABLES))
    follow = command(_follow, "data_dir", "output_dir", targets=list(_STREAMING_JOBS))
    query = command(_query, "data_dir", targets=list(QUERIES))
    commands.add_parser("list", help="Name all queries.").set_defaults(run=None)

    for sub in (export, resume, replay, watch, evolve, sync):
        sub.add_argument(
            "--versions", nargs="+", default=SUPPORTED_VERSIONS, help="those to accept"
        )
        sub.add_argument(
            "--listed-only", action="store_true", help="skip fields that senders add"
        )
        sub.add_argument(
            "--keep-whole",
            nargs="+",
            default=(),
            help="JSON Pointers of objects to leave as JSON",
        )
    export.add_argument(
        "--strict", action="store_true", help="stop if any file is invalid"
    )
    sync.add_argument(
        "--replay", action="store_true", help="also retry the quarantined files"
    )
    sync.add_argument(
        "--csv", action="store_true", help="also write the whole tables as CSV"
    )
    for angle, usual in RECOMMENDED_RANGES.items():
        export.add_argument(
            f"--{angle}", nargs=2, type=float, default=usual, metavar=("LOW", "HIGH")
        )
    for sub in (watch, follow):
        sub.add_argument(
            "--every", help='keep running at an interval such as "1 minute"'
        )
    for sub in (flatten, query):
        sub.add_argument("--format", choices=_WRITERS, default="csv")
    flatten.add_argument(
        "--ancestors", nargs="+", default=(), help="paths to repeat on each record"
    )
    query.add_argument("--output-dir")
    return parser
