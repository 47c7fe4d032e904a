"""Align two tokenizations of the same text for cross-tokenizer distillation.

A is a byte-level BPE tokenizer and B is a SentencePiece model. Both encode the full text. An anchor
is a space that starts a token at the same byte offset in both encodings. No token crosses an anchor,
so anchors split the text into windows of roughly one word. A window's alignment depends only on its
two id sequences, so it is computed once and cached.

A link is a pair of A and B tokens whose byte spans overlap. An alignment has one step per link,
indicating which of the two tokens end with that overlap. A group ends where both tokens do.
"""

import hashlib
import json
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft
from sentencepiece import SentencePieceProcessor

from ridgeline.llm import arrays
from ridgeline.llm.corpus import select_text_rows
from ridgeline.llm.tallies import sum_over_keys
from ridgeline.llm.tokens import Encoder, byte_level_decoded, pack_ids, unpack_ids
from ridgeline.operators.columns import alias_columns

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3

CACHE_BYTES = 8 * 2**20

Tokens = tuple[np.ndarray, np.ndarray]
"""The token count of each text or window, and the flattened token ids."""

_ALIGNMENT_SCHEMA = "doc_id long, a_ids binary, b_ids binary, steps binary"
_LINK_SCHEMA = (
    "doc_id long, group long, a_position long, b_position long, a_id long, b_id long"
)
_SUMMARY_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
)
_ID_BITS = 32
_LINK_BATCH_SIZE = 2**20


def align_tokens(
    docs: DataFrame,
    byte_bpe_file: str,
    sentencepiece_file: str,
    memo_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, token ids (`a_ids`, `b_ids`) and alignment `steps`.

    Ids are packed as 32-bit little-endian integers. Each step is one byte: `A_ENDS`, `B_ENDS` or
    `BOTH_END`. B prepends a space to the text, so one is also prepended for A. Special tokens are
    neither added nor recognised.

    A text has no tokens if it is null, empty or fails to round-trip through either tokenizer (e.g.
    it contains U+2581). Texts are never truncated. Each input row yields one output row regardless
    of its id, other columns are ignored, and empty input returns no rows. No shuffle is needed.
    `memo_bytes` sets the size of each task's window cache and does not affect the result.
    """
    files = (
        Path(byte_bpe_file).read_text(encoding="utf-8"),
        Path(sentencepiece_file).read_bytes(),
    )
    broadcast_files = docs.sparkSession.sparkContext.broadcast(files)
    texts = select_text_rows(docs).select("doc_id", "text")
    return texts.mapInArrow(
        partial(_align_batches, broadcast_files, memo_bytes), _ALIGNMENT_SCHEMA
    )


def explode_token_links(alignments: DataFrame) -> DataFrame:
    """Explode `align_tokens` output into one row per link. Texts without tokens produce no rows.

    Columns: `doc_id`; the link's `group`, `a_position` and `b_position`, each zero-based within
    the document; `a_id` and `b_id`.
    """
    return alignments.mapInArrow(_iter_link_rows, _LINK_SCHEMA)


def count_token_pairs(alignments: DataFrame) -> DataFrame:
    """Return each linked (`a_id`, `b_id`) pair with its document frequency in `documents`.

    `is_best` flags the most frequent pairs for each `a_id`, including ties; these map A's vocabulary
    onto B's. Duplicate rows are counted separately. Counts are pre-aggregated before the shuffle,
    and each `a_id` has at most one row per `b_id`.
    """
    partial_counts = alignments.mapInArrow(
        _count_pairs, "a_id long, b_id long, documents long"
    )
    pair_counts = partial_counts.groupBy("a_id", "b_id").agg(
        F.sum("documents").alias("documents")
    )
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return pair_counts.withColumn("is_best", col("documents") == max_count)


def summarise_alignments(alignments: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Compute per-document alignment statistics using stored `count_token_pairs` output.

    Returns `doc_id`; the counts `n_a`, `n_b`, `n_groups` and `n_links`; `n_best`, the number of links
    whose pair is flagged `is_best`; `count_sum`, the pair document frequencies summed over all links;
    and `groups_sha256`, a digest of the groups serialised as "a1,a2|b1;a3|b2,b3". Documents without
    tokens get counts of 0 and a digest of "".
    """
    pair_key = shiftleft("a_id", _ID_BITS) + col("b_id")
    metrics = alias_columns(n_best=col("is_best").cast("long"), count_sum="documents")
    lookup = pair_counts.select(
        *alias_columns(key=pair_key, uses="documents"), *metrics
    )
    summaries = sum_over_keys(alignments, _summarise_batches, _SUMMARY_SCHEMA, lookup)
    return summaries.select(*summaries.drop("groups_sha256").columns, "groups_sha256")


class _Vocabulary:
    """A lookup from token ids to their bytes."""

    def __init__(self, entries: Sequence[bytes]):
        self._entries = pa.array(entries, pa.binary())
        self.lengths = np.array([len(entry) for entry in entries])
        self._space_marked = np.array([entry.startswith(b" ") for entry in entries])

    def spell(self, tokens: Tokens) -> pa.BinaryArray:
        """Decode each text's tokens to bytes."""
        counts, ids = tokens
        data, offsets = arrays.flatten_bytes(self._entries.take(ids))
        return arrays.split_bytes(
            data, offsets[arrays.run_offsets(counts)], pa.binary()
        )

    def space_marked(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and byte offsets of tokens that start with a space."""
        positions = np.flatnonzero(self._space_marked.take(ids))
        return positions, arrays.run_offsets(self.lengths.take(ids)).take(positions)


class _Aligner:
    """Aligns the output of both tokenizers, caching the steps of each window."""

    def __init__(self, bpe_json: str, model: bytes, memo_bytes: int):
        self._bpe = Encoder(bpe_json, plain_specials=True)
        config = json.loads(bpe_json)
        id_to_bytes = {
            token_id: byte_level_decoded(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._a = _Vocabulary(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )
        self._pieces = SentencePieceProcessor(model_proto=model)
        self._b = _Vocabulary(
            [
                self._piece_bytes(token_id)
                for token_id in range(self._pieces.vocab_size())
            ]
        )
        self._memo_bytes = memo_bytes
        self._forget()

    def tokenise(self, texts: pa.StringArray) -> tuple[Tokens, Tokens]:
        """Encode texts with A and B. A text gets no tokens unless it round-trips through both."""
        prefixed_texts = pc.binary_replace_slice(texts, 0, 0, " ")
        piece_ids = self._pieces.encode(texts.to_pylist(), num_threads=1)
        a = self._bpe.encode(prefixed_texts)
        b = np.fromiter(map(len, piece_ids), np.int64), np.fromiter(
            chain(*piece_ids), np.uint32
        )
        expected = prefixed_texts.cast(pa.binary())
        round_trips = pc.and_(
            pc.equal(self._a.spell(a), expected), pc.equal(self._b.spell(b), expected)
        )
        valid_mask = np.asarray(round_trips)
        return tuple(
            (counts * valid_mask, ids[valid_mask.repeat(counts)])
            for counts, ids in (a, b)
        )

    def align(self, a: Tokens, b: Tokens) -> pa.BinaryArray:
        """Return the alignment steps for each text."""
        (a_counts, a_ids), (_, b_ids) = a, b
        a_candidates, a_offsets = self._a.space_marked(a_ids)
        b_candidates, b_offsets = self._b.space_marked(b_ids)
        a_anchors = a_candidates[np.isin(a_offsets, b_offsets, kind="table")]
        b_anchors = b_candidates[np.isin(b_offsets, a_offsets, kind="table")]
        steps = self._recall(
            pack_ids(np.diff(a_anchors, append=len(a_ids)), a_ids),
            pack_ids(np.diff(b_anchors, append=len(b_ids)), b_ids),
        )
        # Every text has a leading space, so it always starts on a window boundary.
        data, step_offsets = arrays.flatten_bytes(steps)
        first_window = np.searchsorted(a_anchors, arrays.run_offsets(a_counts))
        return arrays.split_bytes(data, step_offsets[first_window], pa.binary())

    def _recall(
        self, a_windows: pa.BinaryArray, b_windows: pa.BinaryArray
    ) -> pa.BinaryArray:
        """Return the alignment steps for each window, computing them only on a cache miss."""
        if self._windows.nbytes + self._steps.nbytes > self._memo_bytes:
            self._forget()
        # Both id sequences decode to the same number of bytes, so the cache key needs no delimiter.
        cache_keys = pc.binary_join_element_wise(
            a_windows, b_windows, b""
        ).dictionary_encode()
        key_indices = cache_keys.indices.to_numpy()
        window_by_key = np.zeros(len(cache_keys.dictionary), np.int64)
        window_by_key[key_indices] = np.arange(len(key_indices))

        cache_indices = arrays.index_in_large(cache_keys.dictionary, self._windows)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._windows) + np.arange(len(misses))
        uncached_tokens = (
            unpack_ids(windows.take(window_by_key[misses]))
            for windows in (a_windows, b_windows)
        )
        self._steps = pa.concat_arrays([self._steps, self._work_out(*uncached_tokens)])
        self._windows = pa.concat_arrays(
            [self._windows, cache_keys.dictionary.take(misses)]
        )
        return self._steps.take(cache_indices).take(key_indices)

    def _work_out(self, a: Tokens, b: Tokens) -> pa.BinaryArray:
        """Compute each window's alignment steps by merging the token end offsets of A and B."""
        (a_counts, a_ids), (_, b_ids) = a, b
        a_offsets = arrays.run_offsets(self._a.lengths[a_ids])
        end_flags = np.zeros(a_offsets[-1] + 1, np.uint8)
        end_flags[a_offsets[1:]] = A_ENDS
        end_flags[np.cumsum(self._b.lengths[b_ids])] += B_ENDS
        link_ends = np.flatnonzero(end_flags)
        step_offsets = np.searchsorted(
            link_ends, a_offsets[arrays.run_offsets(a_counts)], "right"
        )
        return arrays.split_bytes(end_flags[link_ends], step_offsets, pa.binary())

    def _forget(self) -> None:
        self._windows = self._steps = pa.array([], pa.binary())

    def _piece_bytes(self, token_id: int) -> bytes:
        piece = self._pieces.id_to_piece(token_id)
        if self._pieces.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()


class _Links:
    """The links and tokens of a batch of aligned texts, indexed across the whole batch."""

    def __init__(self, batch: pa.RecordBatch):
        self.doc_ids = batch["doc_id"]
        self.a_counts, self.a_ids = unpack_ids(batch["a_ids"])
        self.b_counts, self.b_ids = unpack_ids(batch["b_ids"])
        data, self.bounds = arrays.flatten_bytes(batch["steps"])
        steps = np.frombuffer(data, np.uint8)
        self.counts = np.diff(self.bounds)
        self.ends_group = steps == BOTH_END
        self.a_token = arrays.run_offsets(steps != B_ENDS)[:-1]
        self.b_token = arrays.run_offsets(steps != A_ENDS)[:-1]

    def pairs(self) -> pa.Int64Array:
        """Pack the two token ids of each link into one 64-bit key."""
        a_ids = self.a_ids.take(self.a_token).astype(np.int64)
        return pa.array(a_ids << _ID_BITS | self.b_ids.take(self.b_token))

    def digests(
        self, get_id_strings: Callable[[int], pa.StringArray]
    ) -> pa.StringArray:
        """Return the SHA-256 digest of each text's serialised groups."""
        last_link = np.flatnonzero(self.ends_group)
        a_last = self.a_token.take(last_link)
        b_last = self.b_token.take(last_link)
        a_codes, b_codes = self.a_ids * 3, self.b_ids * 3
        a_codes[a_last] += 1
        b_codes[b_last] += 2
        group_sizes = np.column_stack(
            [np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)]
        )
        is_a = np.tile([True, False], len(group_sizes)).repeat(group_sizes.ravel())
        codes = np.empty(len(is_a), np.uint32)
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = a_codes, b_codes

        id_strings = get_id_strings((int(codes.max(initial=0)) // 3).bit_length())
        data, offsets = arrays.flatten_bytes(id_strings.take(codes))
        spans = pairwise(
            offsets[arrays.run_offsets(self.a_counts + self.b_counts)].tolist()
        )
        serialised = (data[start:end].removesuffix(b";") for start, end in spans)
        return pa.array(
            [hashlib.sha256(s).hexdigest() if s else "" for s in serialised],
            pa.string(),
        )


def _build_id_strings(bits: int) -> pa.StringArray:
    """Format every id below `2**bits` with each of its three possible trailing delimiters.

    Within a group, "," separates ids, "|" follows A's last id and ";" follows B's last id.
    """
    return pa.array(
        [f"{token_id}{delimiter}" for token_id in range(2**bits) for delimiter in ",|;"]
    )


def _align_batches(
    files: Broadcast, memo_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    aligner = None
    for batch in arrays.chunked(batches):
        aligner = aligner or _Aligner(*files.value, memo_bytes)
        a, b = aligner.tokenise(batch["text"])
        id_columns = {
            "doc_id": batch["doc_id"],
            "a_ids": pack_ids(*a),
            "b_ids": pack_ids(*b),
        }
        yield pa.record_batch({**id_columns, "steps": aligner.align(a, b)})


def _iter_links(batches: Iterator[pa.RecordBatch]) -> Iterator[_Links]:
    return map(_Links, arrays.chunked(batches, _LINK_BATCH_SIZE, "steps"))


def _iter_link_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for links in _iter_links(batches):
        doc_indices = arrays.run_indices(links.counts)
        index_columns = {
            "group": arrays.run_offsets(links.ends_group)[:-1],
            "a_position": links.a_token,
            "b_position": links.b_token,
        }
        yield pa.record_batch(
            {
                "doc_id": links.doc_ids.take(doc_indices),
                **{
                    name: indices - indices[links.bounds[doc_indices]]
                    for name, indices in index_columns.items()
                },
                "a_id": links.a_ids[links.a_token].astype(np.int64),
                "b_id": links.b_ids[links.b_token].astype(np.int64),
            }
        )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for links in _iter_links(batches):
        encoded = links.pairs().dictionary_encode()
        pair_keys = encoded.dictionary.to_numpy()
        doc_pairs = np.sort(
            arrays.run_indices(links.counts) << _ID_BITS | encoded.indices.to_numpy()
        )
        doc_counts = np.bincount(
            doc_pairs[arrays.run_start_mask(doc_pairs)].astype(np.uint32),
            minlength=len(pair_keys),
        )
        a_ids, b_ids = np.divmod(pair_keys, 2**_ID_BITS)
        yield pa.record_batch({"a_id": a_ids, "b_id": b_ids, "documents": doc_counts})


def _summarise_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    get_id_strings = cache(_build_id_strings)
    for links in _iter_links(batches):
        summary = {
            "doc_id": links.doc_ids,
            "n_a": links.a_counts,
            "n_b": links.b_counts,
            "n_groups": arrays.run_sums(links.ends_group, links.bounds),
            "n_links": links.counts,
            "groups_sha256": links.digests(get_id_strings),
        }
        yield pa.record_batch(summary), arrays.build_list_array(
            links.counts, links.pairs()
        )
