"""Helpers for array columns. Null arrays are treated as empty throughout."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

ElementFunction = Callable[[Column], Column]


def members(items: Column) -> Column:
    """Return the array, or an empty array if it is null."""
    return coalesce(items, array())


def length(items: Column) -> Column:
    """Return the number of elements."""
    return coalesce(array_size(items), lit(0))


def is_non_empty(items: Column) -> Column:
    """Return whether the array is neither null nor empty."""
    return length(items) > 0


def empty_to_null(items: Column) -> Column:
    """Return the array, or null if it is empty."""
    return when(is_non_empty(items), items)


def concat_all(lists: Column) -> Column:
    """Flatten an array of arrays, preserving order."""
    return flatten(array_compact(members(lists)))


def flat_map(items: Column, func: ElementFunction) -> Column:
    """Apply `func` to each element and concatenate the resulting arrays in order."""
    return concat_all(transform(items, func))


def count_where(items: Column, predicate: ElementFunction) -> Column:
    """Count the elements that satisfy the predicate."""
    return length(F.filter(items, predicate)).cast("long")


def sum_counts(items: Column, count_fn: ElementFunction) -> Column:
    """Sum the integers that `count_fn` returns for each element."""
    return aggregate(
        members(items), lit(0).cast("long"), lambda acc, item: acc + count_fn(item)
    )


def sum_values(items: Column, value_fn: ElementFunction) -> Column:
    """Sum `value_fn` over the elements, skipping nulls; return 0 if there are no values."""
    zero = lit(0.0)
    return aggregate(
        members(items), zero, lambda acc, item: acc + coalesce(value_fn(item), zero)
    )


def bind_once(value: Column, func: ElementFunction) -> Column:
    """Return `func(value)`, evaluating `value` only once even if lambdas in `func` reuse it."""
    return transform(array(value), func)[0]


def value_counts(values: Column) -> Column:
    """Return a struct of `value` and `count` per distinct non-null value, in ascending order."""

    def count_runs(sorted_values: Column) -> Column:
        def summarise_run(start: Column, end: Column) -> Column:
            count = (end - start).cast("long")
            return struct(
                get(sorted_values, start).alias("value"), count.alias("count")
            )

        return _map_runs(sorted_values, lambda value: value, summarise_run)

    return bind_once(sort_array(array_compact(members(values))), count_runs)


def group_by_field(items: Column, key: str) -> Column:
    """Group structs into one array per value of field `key`, including null, with a single sort."""

    def build_groups(elements: Column) -> Column:
        def collect_groups(sorted_entries: Column) -> Column:
            def collect_run(start: Column, end: Column) -> Column:
                indices = sequence(start, end - 1)
                return transform(
                    indices, lambda i: get(elements, get(sorted_entries, i)["at"])
                )

            return _map_runs(sorted_entries, lambda entry: entry["key"], collect_run)

        def to_index_entry(item: Column, i: Column) -> Column:
            return struct(item[key].alias("key"), i.alias("at"))

        return bind_once(
            sort_array(transform(elements, to_index_entry)), collect_groups
        )

    return bind_once(members(items), build_groups)


def _map_runs(
    sorted_items: Column,
    key_fn: ElementFunction,
    func: Callable[[Column, Column], Column],
) -> Column:
    """Apply `func(start, end)` to the half-open index range of each run of equal keys."""

    def get_run_end(item: Column, i: Column) -> Column:
        run_continues = (i + 1 < size(sorted_items)) & key_fn(item).eqNullSafe(
            key_fn(get(sorted_items, i + 1))
        )
        return when(~run_continues, i + 1)

    def apply_to_runs(run_ends: Column) -> Column:
        return transform(
            run_ends, lambda end, i: func(coalesce(get(run_ends, i - 1), lit(0)), end)
        )

    return bind_once(array_compact(transform(sorted_items, get_run_end)), apply_to_runs)
