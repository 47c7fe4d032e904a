"""CSV export with schema evolution: tables gain columns as producers add fields.

Runs the incremental export, whose catalog maps each added field to a permanent column, then writes
a full CSV copy of each table. Rows that predate a field are null in its column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, map_keys, substring

from ridgeline.functions.times import utc_month
from ridgeline.jobs.export import CATALOG_TABLE, ExportOptions, write_wide_csv
from ridgeline.jobs.incremental import IncrementalExport, StoredExport
from ridgeline.operators.columns import alias_columns, union_by_name
from ridgeline.plans import unlisted, wide
from ridgeline.runtime.parallel import run_in_parallel
from ridgeline.runtime.scratch import fresh_folder
from ridgeline.sources.tables import read_input_files

CSV_FOLDER = "csv"


def evolve_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Append new files from `input_dir` to the export in `output_dir`, then publish it as CSV."""
    export = IncrementalExport(spark, output_dir, options)
    export.run_folder(input_dir)
    return publish_csv_tables(export)


def publish_csv_tables(export: StoredExport) -> DataFrame:
    """Write the three tables with all columns under `csv`, and return the field usage summary."""
    store = export.store
    catalog_df = export.store.read(CATALOG_TABLE)

    def write_table(name: str) -> None:
        write_wide_csv(
            catalog_df, store.read(name), f"{store.folder}/{CSV_FOLDER}", name
        )

    run_in_parallel(store.spark, write_table, wide.TABLES)
    return summarise_field_usage(export)


def summarise_field_usage(export: StoredExport) -> DataFrame:
    """Return the column, first month and populated row count of each added field that has data."""
    field_path = explode(map_keys(unlisted.ADDED_FIELDS)).alias("field_path")
    populated_df = union_by_name(
        export.store.read(name).select("landed_at", field_path) for name in wide.TABLES
    )
    first_month = substring(
        utc_month(F.min("landed_at")).cast("string"), 1, len("YYYY-MM")
    )
    usage_df = populated_df.groupBy("field_path").agg(
        *alias_columns(first_month=first_month, filled_rows=count("*"))
    )
    return usage_df.join(
        export.store.read(CATALOG_TABLE).hint("merge"), "field_path"
    ).select("table_name", "field_path", "column_name", "first_month", "filled_rows")


def evolve_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the partners' files month by month, and list the fields that they added."""
    export = IncrementalExport(spark, fresh_folder(spark, "export"))
    export.run(read_input_files(spark, data_dir, "partner_files"))
    return publish_csv_tables(export)
