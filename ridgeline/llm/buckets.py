"""Hash bucketing that co-locates small records by key, for jobs that emit records for every word.

Shuffling each record as its own row would be dominated by per-row overhead. Instead, records for
the same bucket are packed into a compressed payload that Spark shuffles as a single row.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod, spark_partition_id

from ridgeline.llm import arrays
from ridgeline.llm.corpus import materialise
from ridgeline.runtime.scratch import staging_folder
from ridgeline.runtime.session import shuffle_partitions

RecordProducer = Callable[[pa.RecordBatch], tuple[np.ndarray, pa.RecordBatch]]

# Maximum destinations per task in one shuffle, so that payloads stay large enough to compress.
FAN_OUT = 2**14

_PAYLOAD_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "size": pa.int64(), "parcel": pa.binary()}
)
_PAYLOAD_SPARK_SCHEMA = "bucket int, size long, parcel binary"
_BUFFER_BYTES = 32 * 2**20
_PARTS_PER_BUCKET = 8
_TICKS_PER_PART = 32

# Caps the broadcast list of hot keys. Any key beyond the cap has under a millionth of all records,
# and is routed to a single bucket without salting.
_MAX_SPLIT_KEYS = 2**20


def apply_in_buckets(
    texts: DataFrame,
    produce: RecordProducer,
    record_schema: pa.Schema,
    records_per_bucket: int,
    consume: Callable[[pa.Table], pa.Table],
    result_schema: str,
) -> DataFrame:
    """Apply `consume` to the records produced from `texts`, in buckets of about `records_per_bucket`.

    `produce` maps a batch of texts to 64-bit hash keys and their records, which must not contain
    nulls. Records with the same key go to the same bucket, unless a sampling pass estimates that
    they would fill over an eighth of it. Such hot keys are salted using the records' integer
    columns, and their records are flagged as `split`. The results of `consume` for these keys are
    partial, and the caller must merge them.
    """
    spark = texts.sparkSession
    num_records, hot_keys, salt_counts = _measure(
        texts, produce, math.ceil(records_per_bucket / _PARTS_PER_BUCKET)
    )
    parallelism = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    buckets = max(math.ceil(num_records / records_per_bucket), parallelism)
    hot_keys_bc = spark.sparkContext.broadcast((hot_keys, salt_counts))
    routed_schema = record_schema.append(pa.field("split", pa.bool_())).append(
        pa.field("bucket", pa.int32())
    )

    num_shuffles = next(n for n in itertools.count(1) if FAN_OUT**n >= buckets)
    widths = [
        math.ceil(buckets ** (1 / num_shuffles)) ** remaining
        for remaining in reversed(range(num_shuffles))
    ]
    payloads = texts.mapInArrow(
        partial(_partition_records, produce, buckets, hot_keys_bc, widths[0]),
        _PAYLOAD_SPARK_SCHEMA,
    )
    for width, next_width in itertools.pairwise(widths):
        repack = _make_payload_handler(
            partial(_pack_payloads, next_width), routed_schema
        )
        payloads = _group_by_bucket(payloads, buckets, width).applyInArrow(
            repack, _PAYLOAD_SPARK_SCHEMA
        )
    return _group_by_bucket(payloads, buckets, 1).applyInArrow(
        _make_payload_handler(consume, routed_schema), result_schema
    )


def _measure(
    texts: DataFrame, produce: RecordProducer, part: int
) -> tuple[int, pa.Array, np.ndarray]:
    """Return the record count, the hot keys (over `part` records) and the number of salts for each.

    Exact per-key counts would cost as much as the shuffle being planned. Systematic sampling of each
    chunk's sorted keys gives estimates that are accurate for frequent keys and unbiased for all.
    """
    interval = math.ceil(part / _TICKS_PER_PART)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _ in map(produce, arrays.chunked(batches)):
            sampled_keys = np.sort(keys)[int(keys.sum()) % interval :: interval].view(
                np.int64
            )
            yield pa.record_batch(
                {"key": sampled_keys, "load": np.full(len(sampled_keys), interval)}
            )
            yield pa.record_batch({"key": pa.nulls(1, pa.int64()), "load": [len(keys)]})

    samples_by_key = texts.mapInArrow(sample_keys, "key long, load long").groupBy("key")
    is_total = col("key").isNull()
    load = col("load")
    key_counts = samples_by_key.agg(F.sum(load).alias("load")).filter(
        is_total | (load > part)
    )
    with staging_folder(texts.sparkSession) as staging_dir:
        ranked = materialise(key_counts, staging_dir).orderBy(~is_total, -load, "key")
        stats = ranked.limit(_MAX_SPLIT_KEYS).toArrow()
    record_counts = stats["load"].to_numpy()
    salt_counts = np.ceil(record_counts[1:] / part).astype(np.uint64)
    return int(record_counts[:1].sum()), arrays.plain(stats["key"][1:]), salt_counts


def _partition_records(
    produce: RecordProducer,
    buckets: int,
    hot: Broadcast,
    width: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hot_keys, salt_counts = hot.value
    buffer: list[pa.RecordBatch] = []
    for keys, records in map(produce, arrays.chunked(batches)):
        hot_key_idx = arrays.index_in(pa.array(keys.view(np.int64)), hot_keys)
        is_hot = hot_key_idx >= 0
        salt = np.zeros_like(keys)
        salt[is_hot] = _salts(records, is_hot) % salt_counts[hot_key_idx[is_hot]]
        bucket = ((keys + salt) % np.uint64(buckets)).astype(np.int32)
        flagged = records.append_column("split", pa.array(is_hot))
        buffer.append(flagged.append_column("bucket", pa.array(bucket)))
        if sum(batch.nbytes for batch in buffer) >= _BUFFER_BYTES:
            yield from _pack_payloads(width, _drain_batches(buffer)).to_batches()
    if buffer:
        yield from _pack_payloads(width, _drain_batches(buffer)).to_batches()
    arrays.release_memory()


def _salts(records: pa.RecordBatch, mask: np.ndarray) -> np.ndarray:
    """Hash the integer columns and partition id of each record selected by `mask`.

    This spreads out records that share an id or come from duplicate rows, and is deterministic
    across task retries.
    """
    salts = arrays.splitmix64(np.full(mask.sum(), TaskContext.get().partitionId()))
    for column in records.columns:
        if pa.types.is_integer(column.type):
            salts = arrays.splitmix64(salts + column.to_numpy()[mask].astype(np.uint64))
    return salts


def _drain_batches(batches: list[pa.RecordBatch]) -> pa.Table:
    """Combine the batches into a contiguous table, clearing the list to avoid holding two copies."""
    records = pa.Table.from_batches(batches).combine_chunks()
    batches.clear()
    arrays.release_memory()
    return records


def _pack_payloads(width: int, records: pa.Table) -> pa.Table:
    """Pack one compressed payload per non-empty range of `width` buckets, keyed by its first bucket."""
    range_ids = records["bucket"].to_numpy() // width
    order = np.argsort((range_ids % FAN_OUT).astype(np.uint16), kind="stable")
    first, last = arrays.runs(arrays.run_start_mask(range_ids[order]))
    sizes, payloads = [], []
    for start, end in zip(first, last + 1):
        message = records.take(order[start:end]).to_batches()[0].serialize()
        sizes.append(message.size)
        payloads.append(pa.compress(message, "zstd", asbytes=True))
    return pa.table(
        [range_ids[order[first]] * width, sizes, payloads], schema=_PAYLOAD_ARROW_SCHEMA
    )


def _group_by_bucket(payloads: DataFrame, buckets: int, width: int) -> GroupedData:
    """Group payloads by bucket.

    A payload covering a range of buckets is hashed to one of them, to be partitioned further.
    """
    range_size = least(lit(width), buckets - col("bucket"))
    target_bucket = col("bucket") + pmod(
        F.hash(spark_partition_id(), "bucket"), range_size
    )
    num_partitions = max(
        min(shuffle_partitions(payloads.sparkSession), buckets), math.ceil(buckets / 32)
    )
    routed = (
        payloads.withColumn("bucket", target_bucket.cast("int"))
        if width > 1
        else payloads
    )
    return routed.repartitionById(num_partitions, "bucket").groupBy("bucket")


def _make_payload_handler(
    func: Callable[[pa.Table], pa.Table], schema: pa.Schema
) -> Callable[[pa.Table], pa.Table]:
    def handle_payloads(payloads: pa.Table) -> pa.Table:
        batches = [
            pa.ipc.read_record_batch(
                pa.decompress(payload.as_buffer(), size, "zstd"), schema
            )
            for payload, size in zip(payloads["parcel"], payloads["size"].to_pylist())
        ]
        result = func(_drain_batches(batches))
        arrays.release_memory()
        return result

    return handle_payloads
