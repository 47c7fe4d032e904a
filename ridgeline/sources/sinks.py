"""Write tables as CSV, JSON Lines or Parquet.

Each table is a subfolder of the output folder, and rewriting it overwrites only that table. A
hidden marker file next to the folder records that this library owns it; writing to any other
non-empty folder fails. Each writer returns a DataFrame that reads back the written data.
"""

import csv
import io
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, struct, to_csv, when
from pyspark.sql.types import StructType

from ridgeline.operators.columns import nested_to_json, quoted
from ridgeline.operators.sparse import Cells, map_to_arrays, iter_sparse_cells
from ridgeline.runtime.filesystem import Location, arrow_filesystem
from ridgeline.runtime.scratch import parquet_writer
from ridgeline.runtime.side_tables import SideTable, side_table
from ridgeline.sources.folder import list_folder

# Matches part files, marker files, checksums and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|[._]|\w+=")

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Use RFC 4180 quoting and disable whitespace trimming so that strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": _TIMESTAMP_FORMAT,
}

# Up to this many sparse fields are written as native Spark columns, which keeps them in the JVM.
# Beyond that, query planning and per-column map lookups would cost more than processing the data.
_FEW_FIELDS = 64

_CELLS_SCHEMA = "cells map<string, string>"
_FIELDS_PER_BATCH = 2**18


class WideCsv(NamedTuple):
    """Result of a wide CSV write: a DataFrame of the leading columns and the total column count."""

    leading: DataFrame
    width: int


def write_csv(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write CSV with a header. Nested values become JSON; null and "" both become empty fields."""
    flat_df = nested_to_json(rows)
    path = _prepare_table_path(rows.sparkSession, output_dir, name)
    flat_df.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue="").csv(path)
    return read_csv(rows.sparkSession, path, flat_df.schema, len(flat_df.schema))


def write_sparse_csv(
    rows: DataFrame, map_col: str, catalog: DataFrame, output_dir: str, name: str
) -> WideCsv:
    """Write CSV like `write_csv`, expanding the string map `map_col` into any number of columns.

    The expanded columns follow the others. `catalog` has one row per expanded column: its map key
    (`field_path`), its `column_name`, its sort `position` and, optionally, an array of strings to
    treat as `missing`. Missing values and keys that are not in the catalog are omitted.

    Each task reads the catalog and builds its own header and lines, so there is no shuffle, and
    neither the query plan nor driver memory grows with the column count.
    """
    spark = rows.sparkSession
    flat_df = nested_to_json(rows, keep=[map_col])
    missing = (
        "missing"
        if "missing" in catalog.columns
        else "array()::array<string> AS missing"
    )
    entries_df = catalog.selectExpr("field_path", "column_name", "position", missing)
    leading_df = flat_df.drop(map_col)
    first_entries = entries_df.orderBy("position").limit(_FEW_FIELDS + 1).collect()
    if len(first_entries) <= _FEW_FIELDS:
        wide_df = flat_df.select(
            "*", *(_extract_cell(map_col, entry) for entry in first_entries)
        ).drop(map_col)
        written_df = write_csv(wide_df, output_dir, name)
        return WideCsv(
            written_df.selectExpr(*map(quoted, leading_df.columns)),
            len(wide_df.columns),
        )

    path = _prepare_table_path(spark, output_dir, name)
    prefix_struct = struct(*map(quoted, leading_df.columns), lit(""))
    prefix = to_csv(prefix_struct, {**_CSV_OPTIONS, "emptyValue": ""})
    # Guarantee at least one partition so that a task writes the header even for an empty table.
    empty_df = spark.range(1, numPartitions=1).filter("id < 0").select(*[lit(None)] * 3)
    line_parts_df = flat_df.select(
        prefix.alias("start"), *map_to_arrays(map_col)
    ).union(empty_df)
    with side_table(entries_df) as shared_catalog:
        lines_df = line_parts_df.mapInArrow(
            partial(_generate_csv_lines, leading_df.columns, shared_catalog),
            "line string",
        )
        lines_df.write.mode("overwrite").text(path)
    for part_file in Location(spark, path).names():
        if part_file.endswith(".txt"):
            Location(spark, f"{path}/{part_file}").rename(
                f"{part_file.removesuffix('.txt')}.csv"
            )
    width = len(leading_df.columns) + shared_catalog.rows
    return WideCsv(read_csv(spark, path, leading_df.schema, width), width)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    width: int | None = None,
) -> DataFrame:
    """Read a CSV table with `width` columns, estimating the count from the header if omitted.

    `schema` may cover all columns or only the leading ones. Without it, every column is read as a
    string.
    """
    width = width or _estimate_column_count(spark, path)
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, maxColumns=width + 1).csv(
        path, schema=schema
    )


def read_sparse_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV table of any width into a `cells` column mapping names to non-empty values.

    Tasks stream the part files through Arrow's file systems, so no column names reach the driver.
    """
    files_df = list_folder(spark, path).filter(~col("file_name").rlike(r"\A[._]"))
    partitioned_df = files_df.repartition(max(files_df.count(), 1), "file_name")
    return partitioned_df.mapInArrow(
        partial(_read_non_empty_cells, Location(spark, path).uri()), _CELLS_SCHEMA
    )


def write_json_lines(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write one JSON object per line, including null fields."""
    path = _prepare_table_path(rows.sparkSession, output_dir, name)
    rows.write.json(
        path,
        mode="overwrite",
        timestampFormat=_TIMESTAMP_FORMAT,
        ignoreNullFields=False,
    )
    return read_json_lines(rows.sparkSession, path, rows.schema)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the fields in `schema` from a table written by `write_json_lines`."""
    return spark.read.json(path, schema, timestampFormat=_TIMESTAMP_FORMAT)


def write_parquet(
    rows: DataFrame, output_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table, optionally partitioned by a column."""
    path = _prepare_table_path(rows.sparkSession, output_dir, name)
    parquet_writer(rows).save(path, mode="overwrite", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def marker_path(output_dir: str, name: str) -> str:
    """Return the path of the hidden file that marks a table folder as owned by this library."""
    return f"{output_dir}/.{name}.ridgeline"


def _prepare_table_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Check that the table path is safe to overwrite, mark it as owned if new, and return it."""
    path = f"{output_dir}/{name}"
    marker = Location(spark, marker_path(output_dir, name))
    is_owned = marker.exists()
    for entry in Location(spark, path).names():
        if not (is_owned and _SPARK_OUTPUT_PATTERN.match(entry)):
            raise FileExistsError(
                f"Refusing to replace {path}: {entry} was put there by others"
            )
    if not is_owned:
        marker.create_text(
            f"Ridgeline replaces {name} each time that it writes this table.\n"
        )
    return path


def _estimate_column_count(spark: SparkSession, path: str) -> int:
    """Return an upper bound on the column count, based on the commas in the header.

    The header may span several lines and ends on the first line where its quotes are balanced.
    """
    count_exprs = [f"length(value) - length(replace(value, '{char}'))" for char in ',"']
    counts_df = spark.read.text(path).selectExpr(*count_exprs)
    num_lines = 1
    while True:
        comma_counts, quote_counts = (
            np.array([(0, 0), *counts_df.head(num_lines)]).cumsum(0).T
        )
        if len(comma_counts) <= num_lines or (quote_counts[1:] % 2 == 0).any():
            return int(comma_counts[-1]) + 1
        num_lines *= 2


def _extract_cell(map_col: str, entry: Row) -> Column:
    value = col(quoted(map_col))[entry.field_path]
    cell = when(~value.isin(entry.missing), value) if entry.missing else value
    return cell.alias(entry.column_name)


def _generate_csv_lines(
    leading: Sequence[str], catalog: SideTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (
        pa.Table.from_batches(catalog.batches()).sort_by("position").combine_chunks()
    )
    column_names = pa.array([*leading, *entries["column_name"].to_pylist()])
    header = [
        pa.record_batch(
            {"line": [",".join(_quote_csv_fields(column_names).to_pylist())]}
        )
    ]
    for rows, cells in iter_sparse_cells(batches, entries["field_path"].chunk(0)):
        yield from header
        header = []
        valid_cells = cells.without(entries["missing"].chunk(0))
        yield pa.record_batch(
            {"line": _append_cells(rows["start"], valid_cells, len(entries) - 1)}
        )
    if TaskContext.get().partitionId() == 0:
        yield from header


def _append_cells(
    prefixes: pa.StringArray, cells: Cells, num_commas: int
) -> pa.StringArray:
    """Append `num_commas` delimiters to each line prefix, placing each cell in its column."""
    row_offsets = np.searchsorted(cells.row, np.arange(len(prefixes) + 1))
    # Cumulative number of commas before each cell, across all lines.
    comma_counts = np.append(0, cells.row * num_commas + cells.column)
    leading_commas = comma_counts[1:] - np.maximum(
        comma_counts[:-1], cells.row * num_commas
    )
    trailing_commas = np.minimum(
        np.arange(1, len(row_offsets)) * num_commas - comma_counts[row_offsets[1:]],
        num_commas,
    )
    padded_cells = pc.binary_join_element_wise(
        pc.binary_repeat(",", leading_commas), _quote_csv_fields(cells.text), ""
    )
    joined_cells = pc.binary_join(
        pa.ListArray.from_arrays(row_offsets.astype(np.int32), padded_cells), ""
    )
    return pc.binary_join_element_wise(
        prefixes, joined_cells, pc.binary_repeat(",", trailing_commas), ""
    )


def _quote_csv_fields(texts: pa.StringArray) -> pa.StringArray:
    escaped = pc.binary_join_element_wise(
        '"', pc.replace_substring(texts, '"', '""'), '"', ""
    )
    return pc.if_else(pc.match_substring_regex(texts, '[",\r\n]'), escaped, texts)


def _read_non_empty_cells(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = arrow_filesystem(folder)
    csv.field_size_limit(2**31 - 1)
    for part_file in (
        name for batch in batches for name in batch["file_name"].to_pylist()
    ):
        with fs.open_input_stream(f"{root}/{part_file}") as stream:
            reader = csv.reader(io.TextIOWrapper(stream, "utf-8", newline=""))
            header = next(reader, [])
            rows = (list(compress(zip(header, fields), fields)) for fields in reader)
            while chunk := list(
                islice(rows, _FIELDS_PER_BATCH // (len(header) + 1) + 1)
            ):
                yield pa.record_batch(
                    {"cells": pa.array(chunk, pa.map_(pa.string(), pa.string()))}
                )
