"""Sigma clipping: iteratively remove outliers from each group until convergence."""

import itertools
from collections.abc import Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    var_pop,
    when,
)

from ridgeline.functions.values import holds
from ridgeline.operators.columns import alias_columns, union_by_name
from ridgeline.operators.describe import sample_deviation
from ridgeline.operators.joins import lookup_join, measure_json_bytes
from ridgeline.operators.skew import split_large_groups
from ridgeline.runtime.scratch import checkpoint

_Value = TypeVar("_Value", float, Column)

_STATS_SCHEMA = (
    "struct<rounds: int, kept: bigint, removed: bigint,"
    " mean: double, std: double, min: double, max: double>"
)
_ARROW_STATS_TYPE = pa.struct(
    [("rounds", pa.int32()), ("kept", pa.int64()), ("removed", pa.int64())]
    + [(name, pa.float64()) for name in ("mean", "std", "min", "max")]
)


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float = 3.0
) -> DataFrame:
    """Iteratively remove values over `sigmas` sample standard deviations from their group's mean.

    Returns the number of iterations that removed values (`rounds`), the `kept` and `removed`
    counts, and the `mean`, `std`, `min` and `max` of the remaining values. Rows with a null key or
    value are excluded.

    Operates on counts of distinct values. Low-cardinality groups are processed in a single task;
    the others need one distributed aggregation per iteration. `sigmas` must be at least 1, so that
    every group retains at least one value.
    """
    if not sigmas >= 1:
        raise ValueError("Under one deviation, a group could lose all its values")
    non_null_df = df.select(*keys, col(value_col).cast("double").alias("x")).dropna()
    counts = checkpoint(non_null_df.groupBy(*keys, "x").agg(F.count("*").alias("n")))
    small, large = split_large_groups(counts, keys)
    stats = _clip_in_tasks(small, keys, sigmas)
    return (
        stats
        if large is None
        else stats.unionByName(_clip_distributed(large, keys, sigmas))
    )


def _compute_clip_bounds(
    mean: _Value, std: _Value, min_value: _Value, max_value: _Value, sigmas: float
) -> tuple[_Value, _Value, bool | Column]:
    """Return the clip bounds and whether any value is outside them. Accepts floats or Columns."""
    low = mean - std * sigmas
    high = mean + std * sigmas
    return low, high, (std > 0) & ((min_value < low) | (max_value > high))


def _clip_in_tasks(counts: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    def clip_batch(groups: pa.Array) -> pa.Array:
        columns = (
            [field.to_numpy() for field in group.values.flatten()] for group in groups
        )
        return pa.array(
            [_clip_group(x, n, sigmas) for x, n in columns], _ARROW_STATS_TYPE
        )

    histogram = sort_array(collect_list(struct("x", "n")))
    groups = counts.groupBy(*keys).agg(histogram.alias("histogram"))
    stats = arrow_udf(clip_batch, _STATS_SCHEMA)("histogram")
    return groups.select(*keys, stats.alias("figures")).select(*keys, "figures.*")


def _clip_group(x: np.ndarray, n: np.ndarray, sigmas: float) -> tuple:
    total = n.sum()
    for iteration in itertools.count():
        count, mean = n.sum(), np.average(x, weights=n)
        if len(x) == 1:
            return (
                iteration,
                count,
                total - count,
                x[0],
                0.0 if count > 1 else None,
                x[0],
                x[0],
            )
        std = np.sqrt(n @ (x - mean) ** 2 / (count - 1))
        low, high, has_outliers = _compute_clip_bounds(mean, std, x[0], x[-1], sigmas)
        if not has_outliers:
            return iteration, count, total - count, mean, std, x[0], x[-1]
        in_bounds = (low <= x) & (x <= high)
        x, n = x[in_bounds], n[in_bounds]


def _clip_distributed(
    counts: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    low, high, exceeds_bounds = _compute_clip_bounds(
        *map(col, ("mean", "std", "min", "max")), sigmas
    )
    has_outliers = holds(exceeds_bounds)

    remaining = counts.withColumn("_inside", lit(True))
    converged = []
    for iteration in itertools.count():
        stats = checkpoint(_compute_moments(remaining, keys))
        converged.append(
            stats.filter(~has_outliers).withColumn("rounds", lit(iteration))
        )
        bound_cols = alias_columns(_low=greatest("min", low), _high=least("max", high))
        bounds = stats.filter(has_outliers).select(*keys, *bound_cols)
        size_bytes = measure_json_bytes(bounds)
        if not size_bytes:
            return union_by_name(converged)
        remaining = lookup_join(counts, bounds, keys, "inner", size_bytes).withColumn(
            "_inside", col("x").between(col("_low"), col("_high"))
        )


def _compute_moments(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Spark's variance is numerically stable but does not support weights. Compute it per bucket of
    # equally frequent values, then combine the buckets (at most sqrt(2 x rows) of them).
    x = when(col("_inside"), col("x"))
    buckets = counts.groupBy(*keys, "n").agg(
        *alias_columns(
            total=F.sum("n"), kept=F.count(x) * col("n"), min=F.min(x), max=F.max(x)
        ),
        *alias_columns(middle=avg(x), variance=var_pop(x)),
    )
    count = col("kept")
    window = Window.partitionBy(*keys)
    mean = F.sum(count * col("middle")).over(window) / F.sum(count).over(window)
    sum_squares = F.sum(
        count * (col("variance") + F.pow(col("middle") - col("mean"), 2))
    )
    aggregations = alias_columns(
        kept=F.sum(count),
        removed=F.sum("total") - F.sum(count),
        mean=F.max("mean"),
        std=sample_deviation(sum_squares, F.sum(count), F.min("min"), F.max("max")),
        min=F.min("min"),
        max=F.max("max"),
    )
    return buckets.withColumn("mean", mean).groupBy(*keys).agg(*aggregations)
