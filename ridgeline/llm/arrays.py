"""Small NumPy and Arrow building blocks for work inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in runs of about this size, which keeps temporary arrays in the CPU's cache.
CHUNK_BYTES = 2**20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one (the SplitMix64 generator's step)."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(factor)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of `width` consecutive hashes, by the position where it starts."""
    count = max(len(hashes) - width + 1, 0)
    rolled = hashes[:count].copy()
    for step in range(1, width):
        rolled *= np.uint64(0xD1342543DE82EF95)
        rolled += hashes[step : step + count]
    return splitmix64(rolled)


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some back-to-back runs starts, followed by where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of some back-to-back runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the ranges, one range after another."""
    bounds = run_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each run between consecutive `bounds`, which cover all the values."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs in any column from the row before it."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def runs(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last position of each run, given whether each position opens one."""
    first = np.flatnonzero(opens)
    return first, np.append(first, len(opens))[1:] - 1


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each position below `size` lies in one of the half-open ranges."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return np.cumsum(depth[:-1], dtype=np.int32) > 0


def plain(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """The bytes of texts without nulls, back to back, and the `offsets` of the texts in them."""
    texts = plain(texts).cast(pa.large_binary())
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def split_bytes(
    data: bytes | np.ndarray, bounds: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The pieces between consecutive `bounds`, as a string or binary array that shares `data`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def records(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    """The columns as one array of structs."""
    return pa.record_batch(columns).to_struct_array()


def build_list_array(
    lengths: np.ndarray, members: np.ndarray | pa.Array
) -> pa.ListArray:
    """The members, dealt in order into lists of the given lengths."""
    return pa.ListArray.from_arrays(run_offsets(lengths).astype(np.int32), members)


def index_in(values: pa.Array, known: pa.Array) -> np.ndarray:
    """The position of each value among the `known` ones, or -1."""
    return pc.index_in(values, known).fill_null(-1).to_numpy()


def index_in_large(distinct: pa.Array, known: pa.Array) -> np.ndarray:
    """`positions_in` for a few different values among many, with a hash table of only the few."""
    place = index_in(known, distinct)
    positions = np.full(len(distinct), -1)
    positions[place[place >= 0]] = np.flatnonzero(place >= 0)
    return positions


def text_chunks(
    texts: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES
) -> list[slice]:
    """Consecutive runs of whole texts, each of about `size` bytes; at least one run."""
    starts = run_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = np.flatnonzero(run_start_mask(starts // size))[1:]
    return [
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    ]


def chunked(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the `text_chunks` of a string or binary column."""
    for batch in batches:
        for chunk in text_chunks(batch[column], size):
            yield batch[chunk]
        release_memory()


def release_memory() -> None:
    """Hand back what Arrow's allocator hoards, which adds up in a worker that outlives its task."""
    pa.default_memory_pool().release_unused()
