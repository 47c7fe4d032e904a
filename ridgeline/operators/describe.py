"""Descriptive statistics per group, with exact quartiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    col,
    floor,
    lit,
    posexplode_outer,
    sqrt,
    try_divide,
    when,
)

from ridgeline.operators.columns import alias_columns, union_by_name
from ridgeline.operators.ordered import OrderedGroups
from ridgeline.operators.skew import split_large_groups

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("count", "mean", "std", "min", *QUARTILES, "max")


def sample_stddev(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    weight: str | None = None,
    size_as: str | None = None,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, quartiles and max of each measure per group.

    `measures` maps output column prefixes to input columns. `weight` names a frequency weight
    column. Null values are skipped, and rows with a null key are excluded. Quartiles use linear
    interpolation. `size_as` names an output column for the group's row count.

    Quartiles are derived from cumulative counts, so a group's values are never held in memory.
    Small groups need one shuffle. Large groups are pre-aggregated by distinct value, and their
    cumulative counts are then computed in slices.
    """
    frequency = (col(weight) if weight else lit(1)).cast("long").alias("_rows")
    values = array(*(col(name).cast("double") for name in measures.values())).alias(
        "_values"
    )
    small, large = split_large_groups(
        df.dropna(subset=keys).select(*keys, frequency, values), keys
    )

    def unpivot(wide_df: DataFrame) -> DataFrame:
        return wide_df.select(
            *keys, "_rows", posexplode_outer("_values").alias("_measure", "_x")
        )

    groups = OrderedGroups(
        [*keys, "_measure"],
        ["_x"],
        running_sum={"_through": "_weight"},
        group_sum={"_count": "_weight", "_sum": "_weighted"},
    )
    cumulative_dfs = [
        groups.in_one_task(_add_weights(unpivot(small.repartition(*keys))))
    ]
    if large is not None:
        by_value = unpivot(large).groupBy(*keys, "_measure", "_x")
        cumulative_dfs.append(
            groups.in_slices(_add_weights(by_value.agg(F.sum("_rows").alias("_rows"))))
        )

    columns = {size_as: F.max("_rows")} if size_as else {}
    for position, prefix in enumerate(measures):
        is_measure = col("_measure") == position
        columns |= {
            f"{prefix}_{name}": F.max(when(is_measure, col(name)))
            for name in STATISTICS
        }
    return union_by_name(
        _aggregate_statistics(part, [*keys, "_measure"])
        .groupBy(*keys)
        .agg(*alias_columns(**columns))
        for part in cumulative_dfs
    )


def sample_deviation(
    sum_squares: Column, count: Column, low: Column, high: Column
) -> Column:
    """Return the sample standard deviation: null if `count` < 2, exactly 0 for constant values."""
    return when(
        count > 1, when(low == high, 0.0).otherwise(sqrt(sum_squares / (count - 1)))
    )


def all_present(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `all_<column>` flags per group, true where the column contains no nulls."""
    checks = {f"all_{name}": bool_and(col(name).isNotNull()) for name in columns}
    return df.groupBy(*keys).agg(*alias_columns(**checks))


def shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name`, `row_count` and `column_count` of each table."""
    return union_by_name(
        table.select(
            *alias_columns(
                table_name=lit(name),
                row_count=F.count("*"),
                column_count=lit(len(table.columns)),
            )
        )
        for name, table in tables.items()
    )


def _add_weights(df: DataFrame) -> DataFrame:
    weight = when(col("_x").isNotNull(), col("_rows")).otherwise(0)
    return df.withColumns({"_weight": weight, "_weighted": weight * col("_x")})


def _aggregate_statistics(cumulative_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    x = col("_x")
    cumulative_count = col("_through")
    count = col("_count")
    mean = try_divide("_sum", count)
    aggregations = {
        "_rows": F.sum("_rows"),
        "count": F.max(count),
        "mean": F.max(mean),
        "std": sample_deviation(
            F.sum(col("_weight") * (x - mean) * (x - mean)),
            F.max(count),
            F.min(x),
            F.max(x),
        ),
        "min": F.min(x),
        "max": F.max(x),
    }
    for name, fraction in QUARTILES.items():
        # The value at 0-based rank r is the smallest one whose cumulative count exceeds r.
        rank = (count - 1) * fraction
        lower = F.min(when(cumulative_count > floor(rank), x))
        upper = F.min(when(cumulative_count > ceil(rank), x))
        aggregations[name] = lower + (upper - lower) * F.max(rank % 1)
    return cumulative_df.groupBy(*keys).agg(*alias_columns(**aggregations))
