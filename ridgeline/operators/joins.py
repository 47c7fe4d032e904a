"""Skew-resistant joins that do not rely on Spark's size estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from ridgeline.operators.columns import quoted
from ridgeline.runtime.scratch import checkpoint
from ridgeline.runtime.session import (
    max_broadcast_bytes,
    max_group_rows,
    shuffle_partitions,
)


def measure_json_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the rows serialized as JSON, or 0 if there are no rows."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def measured(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and return it with its size in bytes."""
    df = checkpoint(df)
    return df, measure_json_bytes(df)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join `facts` to a `lookup` table with one row per key; `how` is "left" or "inner".

    The join is null-safe. The lookup's size is measured unless `lookup_bytes` gives an upper bound.
    A small lookup is broadcast to avoid shuffling the facts. Otherwise both sides are shuffled,
    and hot keys are salted to spread them across tasks.
    """
    if lookup_bytes is None:
        lookup, lookup_bytes = measured(lookup)
    if lookup_bytes <= max_broadcast_bytes(facts.sparkSession):
        return _null_safe_join(facts, broadcast(lookup), keys, how)
    return _salted_join(facts, lookup, keys, how)


def semi_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of `left` whose `key` occurs in `right`. The key must be unique in `left`.

    The keys of `right` are measured and broadcast if small. Otherwise `left` is shuffled once.
    """
    keys_df, size_bytes = measured(right.select(key))
    strategy = (
        "broadcast" if size_bytes <= max_broadcast_bytes(left.sparkSession) else "merge"
    )
    return left.join(keys_df.hint(strategy), key, "left_semi")


def natural_left_join(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Left join on all common columns. Null join keys never match.

    Unnested tables are far larger than Spark estimates, so a merge hint prevents a broadcast.
    """
    join_keys = [name for name in parents.columns if name in children.columns]
    if not join_keys:
        raise ValueError("The tables have no column in common")
    return parents.join(children.hint("merge"), join_keys, "left")


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    spark = facts.sparkSession
    partitions = shuffle_partitions(spark)
    max_rows = max_group_rows(spark)
    # A key outside the top `partitions` by row count has fewer rows than an average partition, so
    # this bounded list contains every key that needs salting.
    counts = (
        facts.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > max_rows)
    )
    salts = least(ceil(col("_rows") / max_rows), lit(partitions)).alias("_salts")
    hot_keys = broadcast(
        checkpoint(counts.orderBy(desc("_rows")).limit(partitions).select(*keys, salts))
    )

    num_salts = coalesce("_salts", lit(1))
    atomic_cols = [
        quoted(f.name) for f in facts.schema if isinstance(f.dataType, AtomicType)
    ]
    # Hashing the partition ID spreads even identical rows, and is stable across task retries.
    salt = when(
        num_salts > 1, pmod(xxhash64(spark_partition_id(), *atomic_cols), num_salts)
    ).otherwise(0)
    salted_facts = _null_safe_join(facts, hot_keys, keys, "left").withColumn(
        "_salt", salt
    )
    salted_lookup = _null_safe_join(lookup, hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _null_safe_join(
        salted_facts.drop("_salts"),
        salted_lookup.drop("_salts").hint("merge"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
