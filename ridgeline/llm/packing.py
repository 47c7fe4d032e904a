"""Pack tokenised documents into training sequences of roughly equal compute cost.

With per-document attention masking, a sequence of one long document costs more than one of many
short ones, and a training step waits for its most expensive sequence. Document segments are
therefore assigned longest first, each to the lowest-cost sequence with enough free space.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)

from ridgeline.llm import arrays
from ridgeline.llm.corpus import total_text_bytes, select_text_rows
from ridgeline.llm.tokens import Encoder, pack_ids
from ridgeline.runtime.session import shuffle_partitions

SHARD_BYTES = 8 * 2**20

_SHARDS_PER_TASK = 16
_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PACKED_PIECE_SCHEMA = f"{_PIECE_SCHEMA}, sequence_id long, offset long"


@dataclass(frozen=True)
class Packer:
    """The sequence capacity and the cost model used to balance sequences."""

    capacity: int = 2048
    attention_cost: float = 1 / (6 * 2048)
    """The cost per token pair, relative to a cost of 1 per token; about 1 / (6 x model width)."""
    min_cut: int = 8
    """The smallest gap, in tokens, to fill by splitting a segment. Smaller gaps become padding."""

    def cost(self, length: int) -> float:
        """Return a segment's linear token cost plus its quadratic attention cost."""
        return length + self.attention_cost * length**2

    def assign(self, lengths: Sequence[int]) -> list[tuple[int, int, int, int, int]]:
        """Assign segments of at most `capacity` tokens to sequences.

        Returns (segment index, offset in segment, length, sequence index, offset in sequence) tuples.
        Packing starts with the fewest sequences that could hold all tokens. A segment that fits none
        of them is split to fill the largest gap, and its remainder is requeued.
        """
        queue = [
            (-length, segment_idx, 0) for segment_idx, length in enumerate(lengths)
        ]
        heapq.heapify(queue)
        n_sequences = math.ceil(sum(lengths) / self.capacity)
        space_heap = [
            (-self.capacity, 0.0, sequence_idx) for sequence_idx in range(n_sequences)
        ]
        cost_heap: list[tuple[float, int, int]] = []
        assignments = []
        while queue:
            neg_length, segment_idx, segment_offset = heapq.heappop(queue)
            length = -neg_length
            # Segment lengths never increase, so a sequence with space for one also fits the next.
            while space_heap and -space_heap[0][0] >= length:
                neg_free_space, cost, sequence_idx = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (cost, sequence_idx, -neg_free_space))
            if cost_heap:
                cost, sequence_idx, free_space = heapq.heappop(cost_heap)
            elif space_heap and -space_heap[0][0] >= self.min_cut:
                neg_free_space, cost, sequence_idx = heapq.heappop(space_heap)
                free_space = -neg_free_space
                heapq.heappush(
                    queue,
                    (free_space - length, segment_idx, segment_offset + free_space),
                )
                length = free_space
            else:
                cost, sequence_idx, free_space, n_sequences = (
                    0.0,
                    n_sequences,
                    self.capacity,
                    n_sequences + 1,
                )
            assignments.append(
                (
                    segment_idx,
                    segment_offset,
                    length,
                    sequence_idx,
                    self.capacity - free_space,
                )
            )
            if free_space > length:
                heapq.heappush(
                    space_heap,
                    (length - free_space, cost + self.cost(length), sequence_idx),
                )
        return assignments


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    packer: Packer = Packer(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document segment, with its assigned sequence and offset.

    A document is encoded as its ids followed by `end_id`, so a null or empty text is one token. Each
    token belongs to exactly one segment. Columns: `doc_id`, `start` (token offset in the document),
    `length`, `doc_tokens`, `ids` (little-endian, 32 bits each), `sequence_id` and `offset`.

    Long documents are first split at multiples of the capacity. Segments are then hash-partitioned
    into shards of about `shard_bytes` of text, each packed by one task, so the result is independent
    of input partitioning. Ties go to the smaller id. Duplicate rows are each packed, and null ids
    are preserved. Other columns are ignored; empty input stays empty.
    """
    if packer.capacity < 1:
        raise ValueError("A sequence holds at least one token")
    texts = select_text_rows(docs).select("doc_id", "text")
    n_shards = max(
        math.ceil((total_text_bytes(texts) + 64 * texts.count()) / shard_bytes), 1
    )
    sc = docs.sparkSession.sparkContext
    definition = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    segments_df = texts.mapInArrow(
        partial(_pieces, definition, end_id, packer.capacity), _PIECE_SCHEMA
    )
    shard_col = pmod(xxhash64("doc_id", "start", "ids"), lit(n_shards))

    def pack_group(segments: pa.Table) -> pa.Table:
        return _pack_shard(packer, segments, segments["shard"][0].as_py(), n_shards)

    min_partitions = min(n_shards, shuffle_partitions(docs.sparkSession))
    n_partitions = max(min_partitions, math.ceil(n_shards / _SHARDS_PER_TASK))
    sharded_df = segments_df.withColumn("shard", shard_col.cast("int")).repartitionById(
        n_partitions, "shard"
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_group, _PACKED_PIECE_SCHEMA)


def assemble_sequences(
    segments_df: DataFrame, pad_id: int, packer: Packer = Packer()
) -> DataFrame:
    """Return one row per sequence, with its `ids`, segment `lengths`, total `cost` and `padding`.

    A sequence is padded to capacity unless its length is a power of two. Empty input produces no
    sequences.
    """
    sorted_segments = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences_df = segments_df.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"),
        F.sum("length").alias("tokens"),
        F.sum(packer.cost(col("length"))).alias("cost"),
    )
    pad_length = when(bit_count("tokens") == 1, 0).otherwise(
        packer.capacity - col("tokens")
    )
    pad_bytes = unhex(
        repeat(lit(np.array(pad_id, _ID_DTYPE).tobytes().hex()), pad_length.cast("int"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences_df.select(
        "sequence_id",
        concat(ids, pad_bytes).alias("ids"),
        col("pieces.length").alias("lengths"),
        "cost",
        pad_length.alias("padding"),
    )


def _pieces(
    definition: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in arrays.chunked(batches, 2 * arrays.CHUNK_BYTES):
        encoder = encoder or Encoder(definition.value)
        doc_lengths, ids = encoder.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(doc_lengths), end_id)
        doc_lengths = doc_lengths + 1
        n_segments = (doc_lengths - 1) // capacity + 1
        doc_idx = arrays.run_indices(n_segments)
        start = capacity * arrays.ranges(0, n_segments)
        length = np.minimum(doc_lengths[doc_idx] - start, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_lengths[doc_idx],
                "ids": pack_ids(length, ids),
            }
        )


def _pack_shard(
    packer: Packer, segments: pa.Table, shard_id: int, n_shards: int
) -> pa.Table:
    segments = segments.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "ids")]
    )
    assignments = packer.assign(segments["length"].to_pylist())
    assignments.sort(key=lambda assignment: assignment[3:])
    segment_idx, segment_offset, length, sequence_idx, sequence_offset = np.array(
        assignments, np.int64
    ).T
    data, byte_offsets = arrays.flatten_bytes(segments["ids"])
    ids = np.frombuffer(data, _ID_DTYPE)[
        arrays.ranges(
            byte_offsets[segment_idx] // _ID_DTYPE.itemsize + segment_offset, length
        )
    ]
    return pa.table(
        {
            "doc_id": segments["doc_id"].take(segment_idx),
            "start": segments["start"].to_numpy()[segment_idx] + segment_offset,
            "length": length,
            "doc_tokens": segments["doc_tokens"].take(segment_idx),
            "ids": pack_ids(length, ids),
            "sequence_id": sequence_idx * n_shards + shard_id,
            "offset": sequence_offset,
        }
    )
