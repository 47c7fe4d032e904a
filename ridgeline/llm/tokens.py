"""Encode texts as token ids, with a cache so that each distinct word is encoded only once."""

import importlib.util
import json
import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ridgeline.llm import arrays
from ridgeline.llm.words import byte_class

# Bit flags for `_BYTE_CLASS_FLAGS`. U+00C0 to U+07FF have lead bytes C3 to DF; none is whitespace.
_LETTER_OR_DIGIT = 1
_OTHER_ASCII = 2
_VISIBLE = 4
_VISIBLE_START = 8
_SPACE = 16
_LINE_END = 32
_PATTERNS = {
    _LETTER_OR_DIGIT: rb"[0-9A-Za-z]",
    _OTHER_ASCII: rb"[^0-9A-Za-z\x80-\xFF]",
    _VISIBLE: rb"[\x21-\x7E]",
    _VISIBLE_START: rb"[\x21-\x7E\xC3-\xDF]",
    _SPACE: rb" ",
    _LINE_END: rb"\n",
}
_BYTE_CLASS_FLAGS = bytes(
    sum(bit * np.frombuffer(byte_class(p), np.uint8) for bit, p in _PATTERNS.items())
)

# The byte-level BPE pre-tokenizer regex, and the bytes that its vocabularies map to themselves.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, 256)
)
# Short Latin segments, whose character classes are the same in every Unicode version.
_SHORT_LATIN_PATTERN = r"^[\x00-\x{24F}]{1,64}$"
_SEPARATOR, _SEPARATOR_ID = "\uffff", 2**31

_MEMORY_BYTES = 24 * 2**20
_BYTES_PER_CALL = 2**14

_ID_DTYPE = np.dtype("<u4")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the file `name` in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(
    counts: np.ndarray, ids: np.ndarray, kind: np.dtype = _ID_DTYPE
) -> pa.BinaryArray:
    """Pack flattened id sequences into one binary value each, as little-endian uint32 by default."""
    offsets = arrays.run_offsets(counts) * kind.itemsize
    return arrays.split_bytes(ids.astype(kind, copy=False), offsets, pa.binary())


def unpack_ids(
    packed: pa.Array | pa.ChunkedArray, kind: np.dtype = _ID_DTYPE
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `pack_ids` into counts and flattened ids."""
    data, offsets = arrays.flatten_bytes(packed)
    return np.diff(offsets) // kind.itemsize, np.frombuffer(data, kind)


def byte_level_decoded(entry: str) -> bytes:
    """Decode a byte-level vocabulary entry to raw bytes."""
    return entry.translate(_CODEPOINT_TO_BYTE).encode("latin-1", "replace")


class Encoder:
    """Caching encoder that matches a `tokenizers` definition exactly, adding no BOS or EOS tokens.

    Byte-level BPE never merges across certain boundaries, such as between a letter and a comma.
    Texts are split there, and the ids of each segment are cached. For any other tokenizer type, or
    a text containing a special token, the whole text is one segment. Short Latin segments are
    encoded by `tiktoken`, if installed, with the same vocabulary, which is several times faster.

    With `plain_specials`, special tokens in the input are encoded as ordinary text.
    """

    def __init__(self, definition: str, plain_specials: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = plain_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._specials = [
            t["content"] for t in added_tokens if not (plain_specials and t["special"])
        ]
        self._may_cut = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._merger = (
            _build_tiktoken_encoder(config["model"]) if self._may_cut else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the flattened token ids, in input order."""
        data, offsets = arrays.flatten_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_split[1:-1] = _safe_split_mask(data)
        for special in self._specials:
            for text_idx in np.flatnonzero(pc.match_substring(texts, special)):
                is_split[offsets[text_idx] : offsets[text_idx + 1]] = False
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)

        segments = arrays.split_bytes(
            data, split_offsets, pa.string()
        ).dictionary_encode()
        cache_idx = self._look_up(segments.dictionary)
        segment_idx = segments.indices.to_numpy()
        dict_lengths = self._lengths[cache_idx]
        dict_ids = self._ids.take(
            arrays.ranges(arrays.run_offsets(self._lengths)[cache_idx], dict_lengths)
        )
        lengths = dict_lengths.take(segment_idx)
        ids = dict_ids.take(
            arrays.ranges(arrays.run_offsets(dict_lengths).take(segment_idx), lengths)
        )
        return arrays.run_sums(lengths, np.searchsorted(split_offsets, offsets)), ids

    def _forget(self) -> None:
        self._segments = pa.array([], pa.string())
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _look_up(self, segments: pa.StringArray) -> np.ndarray:
        """Return the cache indices of distinct `segments`, encoding and caching any misses."""
        if self._segments.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        cache_idx = arrays.index_in_large(segments, self._segments)
        misses = np.flatnonzero(cache_idx < 0)
        use_tiktoken = self._is_ordinary(segments.take(misses))
        tiktoken_idx = misses[use_tiktoken]
        fallback_idx = misses[~use_tiktoken]
        lengths, ids = zip(
            (self._lengths, self._ids),
            *map(self._merged, _batch_segments(segments.take(tiktoken_idx))),
            *map(self._tokenized, _batch_segments(segments.take(fallback_idx))),
        )
        misses = np.append(tiktoken_idx, fallback_idx)
        cache_idx[misses] = len(self._segments) + np.arange(len(misses))
        self._segments = pa.concat_arrays([self._segments, segments.take(misses)])
        self._lengths, self._ids = np.concatenate(lengths), np.concatenate(ids)
        arrays.release_memory()
        return cache_idx

    def _is_ordinary(self, segments: pa.StringArray) -> np.ndarray:
        is_eligible = pc.match_substring_regex(segments, _SHORT_LATIN_PATTERN)
        for special in self._specials:
            is_eligible = pc.and_not(is_eligible, pc.match_substring(segments, special))
        return np.asarray(is_eligible) & (self._merger is not None)

    def _merged(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self._merger(_SEPARATOR.join([*segments, ""]))
        separator_idx = np.flatnonzero(ids == _SEPARATOR_ID)
        return np.diff(separator_idx, prepend=-1) - 1, np.delete(ids, separator_idx)

    def _tokenized(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(segments)
        )
        return lengths, np.array(encoding.ids, np.uint32)


def _batch_segments(segments: pa.StringArray) -> Iterator[list[str]]:
    chunks = arrays.text_chunks(segments, _BYTES_PER_CALL) if len(segments) else []
    return (np.asarray(segments[chunk]).tolist() for chunk in chunks)


def _build_tiktoken_encoder(model: dict) -> Callable[[str], np.ndarray] | None:
    """Build a `tiktoken` encoder if the byte-level model is plain BPE with ids in merge order."""
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = "merges" in model and not any(map(model.get, options))
    if not (is_plain_bpe and importlib.util.find_spec("tiktoken")):
        return None
    tokens = [
        *map(chr, _CODEPOINT_TO_BYTE),
        *("".join(pair).replace(" ", "") for pair in model["merges"]),
    ]
    ids = [model["vocab"].get(token, -1) for token in tokens]
    if min(ids) < 0 or (np.diff(ids[len(_CODEPOINT_TO_BYTE) :]) <= 0).any():
        return None
    encoding = importlib.import_module("tiktoken").Encoding(
        "own",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=dict(zip(map(byte_level_decoded, tokens), ids)),
        special_tokens={_SEPARATOR: _SEPARATOR_ID},
    )
    return partial(encoding.encode_to_numpy, allowed_special="all")


def _safe_split_mask(data: bytes) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that the byte-level pre-tokenizer is sure to split."""
    flags = np.frombuffer((b" " + data + b" ").translate(_BYTE_CLASS_FLAGS), np.uint8)
    lookbehind = flags[:-3]
    before = flags[1:-2]
    after = flags[2:-1]
    lookahead = flags[3:]
    ends_word = (before & _LETTER_OR_DIGIT > 0) & (after & _OTHER_ASCII > 0)
    starts_whitespace = (before & _VISIBLE > 0) & (after & (_SPACE | _LINE_END) > 0)
    prefix_space = (after & _SPACE > 0) & (lookahead & _VISIBLE_START > 0)
    # A single newline is its own token; one that follows other whitespace may not be.
    single_newline = (
        (lookbehind & _VISIBLE > 0)
        & (before & _LINE_END > 0)
        & (after & _VISIBLE_START > 0)
    )
    return ends_word | starts_whitespace | prefix_space | single_newline
