"""Export the records at any path in JSON files as CSV, with no predefined schema or column limit.

Each record remains a map of strings until a task serializes its CSV line. Column names and types
are stored in a catalog table, so neither the query plan nor driver memory grows with the number of
columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from ridgeline.operators.nested import FieldPath
from ridgeline.operators.sparse import SparseField, expand_map_column
from ridgeline.plans.open_schema import RecordPaths
from ridgeline.runtime.scratch import stage_to_parquet, staging_folder
from ridgeline.sources.sinks import read_sparse_csv, write_parquet, write_sparse_csv

RECORDS_TABLE = "records"
RECORD_COLUMNS_TABLE = "recordColumns"


def export_records(
    files: DataFrame,
    output_dir: str,
    record_path: FieldPath,
    ancestors: Sequence[FieldPath] = (),
) -> DataFrame:
    """Write the rows and columns of `flatten_files` as the CSV table `records`.

    Numbers keep their source formatting. Also writes and returns the `recordColumns` catalog; see
    `RecordPaths.catalog`. Both tables are overwritten. With no records, the CSV has only a header.
    """
    paths = RecordPaths(record_path, ancestors)
    with staging_folder(files.sparkSession) as staging_dir:
        rows = stage_to_parquet(paths.sparse_rows(files), staging_dir)
        catalog = write_parquet(paths.catalog(rows), output_dir, RECORD_COLUMNS_TABLE)
        write_sparse_csv(
            rows.drop("shape"), "fields", catalog, output_dir, RECORDS_TABLE
        )
    return catalog


def read_records(
    spark: SparkSession, output_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read `file_name` and `columns`, cast to their catalog types, from an export of any width.

    Empty strings are read as null. Raises KeyError if a column is not in the catalog.
    """
    catalog = spark.read.parquet(f"{output_dir}/{RECORD_COLUMNS_TABLE}")
    selected_entries = catalog.filter(col("column_name").isin(list(columns)))
    type_names = dict(
        selected_entries.select("column_name", "data_type").collect(),
        file_name="string",
    )
    data_types = {name: DataType.fromDDL(name) for name in set(type_names.values())}
    column_names = dict.fromkeys(["file_name", *columns])
    fields = [
        SparseField(name, name, data_types[type_names[name]]) for name in column_names
    ]
    return expand_map_column(
        read_sparse_csv(spark, f"{output_dir}/{RECORDS_TABLE}"), "cells", fields
    )
