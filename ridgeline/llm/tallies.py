"""Per-document sums of values looked up by key in a corpus-wide table.

A lookup table of words or token pairs grows with the corpus, but a few hot keys account for most
occurrences. Those keys are broadcast, up to a size limit, and summed map-side. Only occurrences of
the remaining keys are shuffled, which avoids skew because none of them is hot.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from ridgeline.llm import arrays
from ridgeline.llm.corpus import materialise
from ridgeline.operators.joins import lookup_join
from ridgeline.runtime.scratch import fresh_folder
from ridgeline.runtime.session import max_broadcast_bytes

KeyExtractor = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, pa.ListArray]]
]

# Size of a hash table entry, excluding its key.
_ENTRY_BYTES = 48


def sum_over_keys(
    df: DataFrame, describe: KeyExtractor, schema: str, lookup: DataFrame
) -> DataFrame:
    """Return each row's `schema` columns, followed by the lookup values summed over its keys.

    `describe` maps each input batch to the `schema` columns and a list of keys per row. `lookup`
    is read several times and has one row per `key`, with a positive `uses` count and any number of
    numeric value columns. A key contributes its values once per occurrence; keys missing from
    `lookup` contribute nothing.
    """
    spark = df.sparkSession
    is_hot, rare_bytes = _select_hot_keys(lookup, max_broadcast_bytes(spark) // 2)
    hot_lookup, rare_lookup = (
        lookup.filter(condition).drop("uses") for condition in (is_hot, ~is_hot)
    )
    types = dict(hot_lookup.dtypes)
    value_columns = [name for name in types if name != "key"]

    add_hot_sums = partial(
        _sum_hot_keys, describe, spark.sparkContext.broadcast(hot_lookup.toArrow())
    )
    sums_schema = ", ".join(f"{name} {types[name]}" for name in value_columns)
    partial_sums = df.mapInArrow(
        add_hot_sums, f"{schema}, {sums_schema}, _rare array<{types['key']}>"
    )
    if not rare_bytes:
        return partial_sums.drop("_rare")

    with_row_ids = partial_sums.withColumn("_row", monotonically_increasing_id())
    partial_sums = materialise(with_row_ids, fresh_folder(spark, "tallies"))
    rare_keys = partial_sums.select("_row", explode("_rare").alias("key"))
    matches_by_row = lookup_join(
        rare_keys, rare_lookup, ["key"], "inner", rare_bytes
    ).groupBy("_row")
    rare_sums = matches_by_row.agg(
        struct(*(F.sum(name).alias(name) for name in value_columns)).alias("_rest")
    )
    totals = {
        name: col(name) + coalesce(f"_rest.{name}", lit(0)) for name in value_columns
    }
    joined = partial_sums.drop("_rare").join(rare_sums.hint("merge"), "_row", "left")
    return joined.withColumns(totals).drop("_row", "_rest")


def _select_hot_keys(lookup: DataFrame, budget_bytes: int) -> tuple[Column, int]:
    """Return a predicate for the hottest keys that fit `budget_bytes`, and the size of the rest."""
    frequency_bin = floor(log2("uses") * 4)
    size_bytes = F.sum(octet_length(col("key").cast("string")) + _ENTRY_BYTES)
    bins = sorted(lookup.groupBy(frequency_bin).agg(size_bytes).collect())
    while bins and bins[-1][1] <= budget_bytes:
        budget_bytes -= bins.pop()[1]
    return frequency_bin > (bins[-1][0] if bins else -1), sum(
        size_bytes for _, size_bytes in bins
    )


def _sum_hot_keys(
    describe: KeyExtractor, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hot_keys = arrays.plain(common.value["key"])
    table = common.value.drop_columns("key")
    # Append a zero so that keys missing from the broadcast table (index -1) contribute nothing.
    values_by_column = {
        name: np.append(table[name].to_numpy(), 0) for name in table.column_names
    }
    for batch, keys in describe(batches):
        bounds = arrays.run_offsets(keys.value_lengths().to_numpy())
        encoded = keys.flatten().dictionary_encode()
        lookup_indices = arrays.index_in_large(encoded.dictionary, hot_keys)
        key_indices = encoded.indices.to_numpy()
        for name, values in values_by_column.items():
            sums = arrays.run_sums(
                values[lookup_indices].take(key_indices), bounds, values.dtype
            )
            batch = batch.append_column(name, pa.array(sums))
        is_rare = (lookup_indices < 0).take(key_indices)
        rare_keys = arrays.build_list_array(
            arrays.run_sums(is_rare, bounds),
            encoded.dictionary.take(key_indices[is_rare]),
        )
        yield batch.append_column("_rare", rare_keys)
