"""Corpus table readers and document-level helpers shared by all operators."""

import math
import string
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    translate,
    xxhash64,
)

from ridgeline.llm import arrays
from ridgeline.operators.joins import lookup_join, measured
from ridgeline.operators.skew import repartition_small_scan
from ridgeline.runtime.scratch import fresh_folder

# Join key from a result back to its source row. The text hash distinguishes rows with duplicate ids.
ROW_KEY = ["doc_id", "text_key"]

BLOCK_BYTES = 32 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`.

    A null id evaluates to false.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_text_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the `ROW_KEY` columns, `text` as non-null valid UTF-8, and `extra_cols`."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    cleaned = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )
    return cleaned.withColumn("text_key", F.hash("text"))


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping nulls and taking the maximum over duplicates."""
    non_null_labels = labels.filter(
        col("doc_id").isNotNull() & col(label_col).isNotNull()
    )
    label = (col(label_col).cast("int") > 0).cast("int")
    return non_null_labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(label).alias("label")
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded` on `ROW_KEY`, preserving all columns of `docs`."""
    excluded_keys = excluded.select(*ROW_KEY, lit(True).alias("unwanted")).distinct()
    joined = lookup_join(
        select_text_rows(docs, row_struct()).drop("text"), excluded_keys, ROW_KEY
    )
    return joined.filter(col("unwanted").isNull()).select("row.*")


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *extra_cols: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF to small chunks of `text` and `extra_cols`."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        arrays.release_memory()
        chunks = arrays.text_chunks(columns[0])
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return arrow_udf(apply_in_chunks, return_type)("text", *extra_cols)


def materialise(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet table, which is smaller than a checkpoint, and read it back.

    Spark removes the upstream shuffle files immediately instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def search_in_broadcast_blocks(
    probes: DataFrame,
    search: Callable[[Broadcast], DataFrame],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run `search` on each block of `probes`, such as test items, and return the combined results.

    The probes are sized and broadcast as Arrow tables of about `block_bytes`. Each block's results
    are written to the shared directory before the next is read, so only one is in memory at a time.
    """
    spark = probes.sparkSession
    probes, total_bytes = measured(probes)
    num_blocks = max(math.ceil(total_bytes / block_bytes), 1)
    output_dir = fresh_folder(spark, "findings")
    for block_id in range(num_blocks):
        block = probes.filter(pmod(xxhash64(*probes.columns), num_blocks) == block_id)
        block_bc = spark.sparkContext.broadcast(block.toArrow())
        results = search(block_bc)
        results.write.parquet(output_dir, mode="append")
        block_bc.destroy()
    return spark.read.schema(results.schema).parquet(output_dir)
