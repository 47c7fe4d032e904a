"""Helpers for handling data skew and low scan parallelism."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from ridgeline.operators.joins import lookup_join, measured
from ridgeline.runtime.filesystem import count_listed_files
from ridgeline.runtime.session import max_group_rows


def split_large_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups that fit in one task and oversized groups (None if there are none).

    This counts the rows per group, so checkpoint inputs that are expensive to compute first.
    """
    counts_df = df.groupBy(*keys).agg(count("*").alias("_group_rows"))
    hot_keys_df, size_bytes = measured(
        counts_df.filter(col("_group_rows") > max_group_rows(df.sparkSession))
    )
    if not size_bytes:
        return df, None
    joined_df = lookup_join(df, hot_keys_df, keys, lookup_bytes=size_bytes)
    is_small = col("_group_rows").isNull()
    return joined_df.filter(is_small).drop("_group_rows"), joined_df.filter(
        ~is_small
    ).drop("_group_rows")


def repartition_small_scan(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with too few splits across all cores, ahead of expensive per-row work.

    Inputs that already have enough splits are returned unchanged.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    if (
        count_listed_files(scan_df) >= parallelism
        or scan_df.rdd.getNumPartitions() >= parallelism
    ):
        return scan_df
    return scan_df.repartition(parallelism, key)
