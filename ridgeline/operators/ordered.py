"""Window calculations and rankings that stay parallel on heavily skewed keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ridgeline.operators.columns import alias_columns
from ridgeline.operators.joins import lookup_join
from ridgeline.operators.skew import split_large_groups
from ridgeline.runtime.scratch import checkpoint
from ridgeline.runtime.session import shuffle_partitions

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Window columns partitioned by `keys` and sorted ascending by `order`.

    Each mapping is from an output column name to its source column.
    """

    keys: Sequence[str]
    order: Sequence[str]
    running_sum: Mapping[str, str] = field(default_factory=dict)
    """The cumulative sum, including the current row."""
    group_sum: Mapping[str, str] = field(default_factory=dict)
    """The sum over the whole group."""
    previous: Mapping[str, str] = field(default_factory=dict)
    """The last non-null value before the current row."""
    following: Mapping[str, str] = field(default_factory=dict)
    """The value in the next row."""

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the window columns, choosing a strategy for each group based on its size."""
        small_df, large_df = split_large_groups(df, self.keys)
        result_df = self.in_one_task(small_df)
        return (
            result_df
            if large_df is None
            else result_df.unionByName(self.in_slices(large_df))
        )

    def in_one_task(self, df: DataFrame) -> DataFrame:
        """Add the columns with a plain window, for groups known to be small."""
        return df.withColumns(self._windows(self.keys))

    def in_slices(self, df: DataFrame) -> DataFrame:
        """Add the window columns for groups of any size.

        Range partitioning splits the groups into evenly sized slices. Windows run within each
        slice, and one summary row per slice propagates sums and adjacent values across boundaries.
        """
        num_partitions = shuffle_partitions(df.sparkSession)
        partitioned_df = df.repartitionByRange(num_partitions, *self.keys, *self.order)
        # Range boundaries are sampled, so checkpoint to fix them before the slices are read twice.
        sliced_df = checkpoint(partitioned_df.withColumn(_SLICE, spark_partition_id()))
        slice_keys = [*self.keys, _SLICE]
        windowed_df = (
            lookup_join(sliced_df, self._carried_across(sliced_df), slice_keys)
            .repartitionById(num_partitions, _SLICE)
            .withColumns(self._windows(slice_keys))
        )

        columns = {}
        for name in (
            *self.running_sum,
            *self.group_sum,
            *self.previous,
            *self.following,
        ):
            local = col(name)
            carry = col(f"_carried_{name}")
            if name in self.running_sum:
                columns[name] = coalesce(local + carry, local, carry)
            else:
                columns[name] = (
                    carry if name in self.group_sum else coalesce(local, carry)
                )
        return windowed_df.select(*df.columns, *alias_columns(**columns))

    def _windows(self, keys: Sequence[str]) -> dict[str, Column]:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        unbounded = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            **{
                name: F.sum(src).over(cumulative)
                for name, src in self.running_sum.items()
            },
            **{
                name: F.sum(src).over(unbounded) for name, src in self.group_sum.items()
            },
            **{
                name: last(src, True).over(preceding)
                for name, src in self.previous.items()
            },
            **{name: lead(src).over(window) for name, src in self.following.items()},
        }

    def _carried_across(self, sliced_df: DataFrame) -> DataFrame:
        """Compute the values each slice needs from the other slices in its group."""
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        unbounded = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        sort_key = struct(*self.order)

        def last_non_null(src: str) -> Column:
            return max_by(src, when(col(src).isNotNull(), sort_key))

        sum_columns = {**self.running_sum, **self.group_sum}
        summary_df = sliced_df.groupBy(*self.keys, _SLICE).agg(
            *(F.sum(src).alias(name) for name, src in sum_columns.items()),
            *(last_non_null(src).alias(name) for name, src in self.previous.items()),
            *(
                min_by(src, sort_key).alias(name)
                for name, src in self.following.items()
            ),
        )
        carries = {
            **{name: F.sum(name).over(preceding) for name in self.running_sum},
            **{name: F.sum(name).over(unbounded) for name in self.group_sum},
            **{name: last(name, True).over(preceding) for name in self.previous},
            **{name: lead(name).over(window) for name in self.following},
        }
        return summary_df.select(
            *self.keys,
            _SLICE,
            *(expr.alias(f"_carried_{name}") for name, expr in carries.items()),
        )


def as_of_join(
    events_df: DataFrame, states_df: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    """Join each event to the latest state for its `key` at or before the event's time.

    `states_df` must have non-null `key`, `time_col` and `state_col` columns. Ties on time resolve
    to the greatest state. The inputs are unioned into one timeline to avoid a many-to-many join.
    """
    df = states_df.select(
        key, time_col, col(state_col).alias("_state"), lit(False).alias("_event")
    )
    df = df.unionByName(
        events_df.withColumns({"_event": lit(True), "_tie": xxhash64(struct("*"))}),
        allowMissingColumns=True,
    )
    # The hash breaks ties between simultaneous events, so range partitioning can split them too.
    groups = OrderedGroups(
        [key], [time_col, "_event", "_state", "_tie"], previous={state_col: "_state"}
    )
    return (
        groups.apply(checkpoint(df))
        .filter("_event")
        .select(*events_df.columns, state_col)
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by `order_by` with nulls first.

    Partial aggregation means each task shuffles only one row per key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    last_row = max_by(struct(*value_columns), struct(*order_by)).alias("_winner")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_winner.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with a 1-based rank in column `place`.

    Spark also applies limits of up to 1,000 before the shuffle, so hot keys stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
