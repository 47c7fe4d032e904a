"""Export site files to three wide CSV tables, area statistics and corrected angles."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit
from pyspark.sql.types import StringType

from ridgeline.functions.angles import RECOMMENDED_RANGES, AngleRange
from ridgeline.functions.values import SUPPORTED_VERSIONS, number
from ridgeline.operators.columns import (
    create_literal_df,
    alias_columns,
    project,
    quoted,
    select_as,
    union_by_name,
)
from ridgeline.operators.joins import lookup_join
from ridgeline.plans import unlisted, wide
from ridgeline.plans.statistics import STATISTICS_PARTS, material_statistics
from ridgeline.plans.tables import mounting_planes
from ridgeline.runtime.parallel import run_in_parallel, side_by_side
from ridgeline.runtime.scratch import fresh_folder, stage_to_parquet, staging_folder
from ridgeline.schema import MAX_ENTRIES, struct_of
from ridgeline.sources.folder import read_folder
from ridgeline.sources.parsing import (
    InvalidDocumentError,
    accepted,
    parse_documents,
    rejected,
    require_valid,
    validate,
)
from ridgeline.sources.sinks import (
    WideCsv,
    read_csv,
    read_sparse_csv,
    write_csv,
    write_parquet,
    write_sparse_csv,
)
from ridgeline.sources.tables import DocumentTable, read_input_files

QUARANTINE_TABLE = "rejected"
CATALOG_TABLE = "catalog"


@dataclass(frozen=True)
class ExportOptions:
    """Validation, parsing and angle correction options for an export run."""

    versions: Sequence[str] = SUPPORTED_VERSIONS
    strict: bool = False
    """Fail before writing any output if a file is invalid, instead of quarantining it."""
    unlisted_fields: bool = True
    """Include added fields (not in the document schema). Files with any are parsed in Python."""
    keep_whole: Sequence[str] = ()
    """JSON Pointers of added objects to keep as one JSON column, e.g. those with dynamic keys."""
    ranges: Mapping[str, AngleRange] = field(default_factory=RECOMMENDED_RANGES.copy)


@dataclass(frozen=True)
class StagedFiles(DocumentTable):
    """Staging table of parsed and validated files, shared by all downstream steps."""

    most_added: int = 0
    """Maximum number of added fields in any one file."""

    def flat(self, name: str, keep: Sequence[str] = ()) -> DataFrame:
        """Flatten the accepted files into the named wide table, with added fields in one map."""
        rows = unlisted.sparse_table(
            accepted(self.read(*unlisted.PARTS[name])), name, keep
        )
        return rows.withMetadata(unlisted.ADDED_FIELDS, {MAX_ENTRIES: self.most_added})

    def new_fields(self, catalog: DataFrame | None = None) -> DataFrame:
        """Return entries for added fields missing from the catalog, using accepted files only."""
        return unlisted.find_new_catalog_entries(accepted(self.read()), catalog)


def export_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Run the export on every file in a folder; see `run_export`."""
    with staging_folder(spark) as listing_dir:
        return run_export(
            read_folder(spark, input_dir, listing_dir), output_dir, options
        )


def run_export(
    files: DataFrame, output_dir: str, options: ExportOptions = ExportOptions()
) -> DataFrame:
    """Overwrite the six export tables and return the row and column counts of each.

    mountingPlanes, obstructions, buildingPolygon and statistics are written as CSV.
    correctedAngles and the quarantine table, `rejected`, are written as Parquet, as is the
    accompanying `catalog` of added fields.
    Raises InvalidDocumentError if a file is invalid in strict mode.
    """
    spark = files.sparkSession

    def write_table(
        name: str, rows: DataFrame, writer: Callable
    ) -> tuple[str, int, int]:
        observation = Observation()
        output = writer(
            rows.observe(observation, count("*").alias("rows")), output_dir, name
        )
        column_count = (
            output.width if isinstance(output, WideCsv) else len(output.columns)
        )
        return name, observation.get["rows"], column_count

    def get_wide_table(name: str) -> DataFrame:
        return planes_future.result() if name == "mountingPlanes" else staged.flat(name)

    def write_wide_table(name: str) -> tuple[str, int, int]:
        return write_table(
            name, get_wide_table(name), partial(write_wide_csv, catalog_future.result())
        )

    def write_corrected_angles(name: str) -> tuple[str, int, int]:
        rows = wide.correct_angles(planes_future.result(), options.ranges)
        if unlisted.get_catalog_entries(
            catalog_future.result(), "mountingPlanes"
        ).isEmpty():
            rows = rows.drop(unlisted.ADDED_FIELDS)
        return write_table(name, rows, write_parquet)

    def write_statistics(name: str) -> tuple[str, int, int]:
        documents = accepted(staged.read(*STATISTICS_PARTS))
        return write_table(name, material_statistics(documents, stored=True), write_csv)

    with (
        staged_files(files, options) as staged,
        staging_folder(spark) as planes_dir,
        side_by_side(spark) as submit,
    ):
        planes_future = submit(
            lambda: stage_to_parquet(staged.flat("mountingPlanes"), planes_dir)
        )
        catalog_future = submit(
            lambda: write_parquet(staged.new_fields(), output_dir, CATALOG_TABLE)
        )
        write_futures = [
            *(submit(write_wide_table, name) for name in wide.TABLES),
            submit(write_statistics, "statistics"),
            submit(write_corrected_angles, "correctedAngles"),
            submit(
                write_table, QUARANTINE_TABLE, rejected(staged.read()), write_parquet
            ),
        ]
        report = [future.result() for future in write_futures]
    return create_literal_df(
        spark, report, "table_name string, row_count long, column_count int"
    )


def export_table(
    files: DataFrame,
    output_dir: str,
    name: str,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Write one of the three wide tables as CSV and read back its schema-defined columns."""
    with staged_files(files, options, [name]) as staged:
        return write_wide_csv(
            staged.new_fields(), staged.flat(name), output_dir, name
        ).leading


@contextmanager
def staged_files(
    files: DataFrame, options: ExportOptions, tables: Sequence[str] = tuple(wide.TABLES)
) -> Iterator[StagedFiles]:
    """Read, parse and validate files in one pass, staging them as Parquet until the context exits.

    Accepted files retain the document fields required by `tables`; rejected files retain their raw
    `content`. Each downstream step reads only the columns it needs.
    """
    if options.unlisted_fields:
        schema = unlisted.sparse_schema(tables)
        field_collector = unlisted.make_added_field_collector(
            tables, options.keep_whole
        )
        parsed = parse_documents(files, schema, options.versions, field_collector)
    else:
        schema = unlisted.declared_schema(tables)
        parsed = unlisted.with_empty_signature(
            parse_documents(files, schema, options.versions)
        )
    column_exprs = {name: quoted(name) for name in parsed.columns}
    column_exprs |= {
        name: f"if(reason IS NULL, {column_exprs[name]}, NULL)" for name in schema.names
    }
    rows = project(
        parsed, {**column_exprs, "content": "if(reason IS NULL, NULL, content)"}
    )
    with staging_folder(files.sparkSession) as staging_dir:
        observation = Observation()
        staged = stage_to_parquet(
            rows.observe(observation, unlisted.most_added().alias("most")), staging_dir
        )
        if options.strict:
            require_valid(staged)
        yield StagedFiles(
            files.sparkSession, staging_dir, staged.schema, observation.get["most"]
        )


def write_wide_csv(
    catalog: DataFrame, rows: DataFrame, output_dir: str, name: str
) -> WideCsv:
    """Write a wide table as CSV, with a column for each of its entries in the catalog."""
    entries = unlisted.get_catalog_entries(catalog, name)
    return write_sparse_csv(rows, unlisted.ADDED_FIELDS, entries, output_dir, name)


def profile_added_columns(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compute completeness and numeric statistics per added field in exported CSVs of any width."""

    def read_cells(name: str) -> DataFrame:
        cell = explode("cells").alias("column_name", "value")
        rows = read_sparse_csv(spark, f"{output_dir}/{name}")
        return rows.select(lit(name).alias("table_name"), cell)

    catalog = spark.read.parquet(f"{output_dir}/{CATALOG_TABLE}")
    populated_cells = union_by_name(run_in_parallel(spark, read_cells, wide.TABLES))
    added_cells = lookup_join(
        populated_cells, catalog, ["table_name", "column_name"], "inner"
    )
    numeric_value = number(col("value"))
    metrics = alias_columns(
        filled_rows=count("*"),
        characters=F.sum(length("value")),
        numeric_rows=count(numeric_value),
        min_number=F.min(numeric_value),
        max_number=F.max(numeric_value),
    )
    return added_cells.groupBy("table_name", "field_path").agg(*metrics)


def roof_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landed files and return the row and column counts of each output table."""
    return run_export(read_input_files(spark, data_dir), fresh_folder(spark, "export"))


def export_mounting_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide mounting-plane CSV for the landed files and read it back."""
    return select_as(
        _export_landed_table(spark, data_dir, "mountingPlanes"), wide.SHORT_PLANE_NAMES
    )


def export_obstructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the obstruction CSV for the landed files and read it back."""
    return select_as(
        _export_landed_table(spark, data_dir, "obstructions"),
        wide.SHORT_OBSTRUCTION_NAMES,
    )


def export_building_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the building outline CSV for the landed files and read it back."""
    return select_as(
        _export_landed_table(spark, data_dir, "buildingPolygon"),
        wide.SHORT_OUTLINE_NAMES,
    )


def added_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the partner files and profile the added columns in the resulting CSVs."""
    output_dir = fresh_folder(spark, "export")
    run_export(read_input_files(spark, data_dir, "partner_files"), output_dir)
    return profile_added_columns(spark, output_dir)


def export_archived_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived planes as CSV, one row per plane, and read them back."""
    return write_csv(
        mounting_planes(spark, data_dir), fresh_folder(spark, "export"), "planes"
    )


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landed files and list them with their rejection reasons."""
    invalid_files = rejected(validate(read_input_files(spark, data_dir)))
    quarantined = write_parquet(
        invalid_files, fresh_folder(spark, "export"), QUARANTINE_TABLE
    )
    return quarantined.select("file_name", "reason", "detail")


def strict_run_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict export on the valid files, then on all files, and report on both runs.

    Demonstrates that a run aborted by an invalid file leaves the published tables unchanged.
    """
    files = read_input_files(spark, data_dir)
    output_dir = fresh_folder(spark, "export")
    report = []
    for run_no, batch in enumerate([accepted(validate(files)), files], start=1):
        observation = Observation()
        observed_batch = batch.observe(observation, count("*").alias("files"))
        try:
            run_export(observed_batch, output_dir, ExportOptions(strict=True))
            invalid_count, status = 0, "completed"
        except InvalidDocumentError as error:
            invalid_count, status = error.invalid_files, "stopped"
        published = read_csv(
            spark, f"{output_dir}/mountingPlanes", struct_of(id=StringType())
        )
        report.append(
            (run_no, observation.get["files"], invalid_count, status, published.count())
        )
    report_schema = (
        "run_no int, files long, invalid_files long, status string, published_rows long"
    )
    return create_literal_df(spark, report, report_schema)


def _export_landed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return export_table(
        read_input_files(spark, data_dir), fresh_folder(spark, "export"), name
    )
