"""Vectorised word tokenization for batches of texts, without a Python object per word."""

import re

import numpy as np
import pyarrow as pa

from ridgeline.llm import arrays


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps each byte to 1 if it matches `pattern`, otherwise to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


def byte_class_mask(data: bytes, class_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a `byte_class`."""
    return np.frombuffer(data.translate(class_table), bool)


# Byte classes for the two word definitions. Both treat all non-ASCII characters as word characters.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """The words in a batch of texts, indexed across the whole batch; `lower` lowercases A-Z only.

    Per word, `starts` and `ends` are byte offsets into `data`, and `text` is the index of its text.
    Per text, `counts` is the word count, `first` the index of the first word and `bounds` the
    starting byte offset. `first` and `bounds` each have an extra entry that marks the end.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, word_class: bytes, lower: bool = False
    ):
        data, self.bounds = arrays.flatten_bytes(texts)
        self.data = data.lower() if lower else data
        in_word = np.concatenate([[False], byte_class_mask(data, word_class), [False]])
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.bounds] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)
        self.text = arrays.run_indices(self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def place(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the zero-based position of each given word within its text."""
        return word_idx - self.first[self.text[word_idx]]

    def strings(self) -> pa.StringArray:
        """Return all words as an Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_separators = arrays.split_bytes(self.data, offsets, pa.string())
        return words_and_separators.take(np.arange(0, 2 * len(self), 2))

    def numbered(self) -> tuple[np.ndarray, pa.StringArray]:
        """Dictionary-encode the words, returning their ids and the vocabulary."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def passages(self, first: np.ndarray, last: np.ndarray) -> pa.StringArray:
        """Return the text from each word in `first` to the corresponding word in `last`, inclusive."""
        starts = self.starts[first]
        lengths = self.ends[last] - self.starts[first]
        byte_array = pa.array(np.frombuffer(self.data, np.uint8))
        passage_bytes = pa.LargeListViewArray.from_arrays(
            starts, lengths, byte_array
        ).flatten()
        return arrays.split_bytes(
            passage_bytes.to_numpy(), arrays.run_offsets(lengths), pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)

        def hash_blocks(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - offsets
            return arrays.splitmix64(
                (blocks[offsets] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)])
                ^ arrays.splitmix64(remaining)
            )

        hashes = hash_blocks(self.starts, self.ends)
        long_word_idx = np.flatnonzero(self.ends - self.starts > 8)
        extra_blocks = (self.ends[long_word_idx] - self.starts[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_idx] + 8 * arrays.ranges(1, extra_blocks),
            self.ends[word_idx],
        )
        hashes[long_word_idx] += arrays.run_sums(
            tail_hashes, arrays.run_offsets(extra_blocks), np.uint64
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words within a single text."""
        return arrays.ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of distinct `width`-word shingles per text, and their flattened hashes.

        A text shorter than `width` has one shingle of all its words; a text without words has none.
        """
        padded = np.zeros(len(self) + width * len(self.counts), np.uint64)
        padded[np.arange(len(self)) + width * self.text] = self.hashes()
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = arrays.ranges(self.first[:-1] + width * np.arange(len(counts)), counts)
        shingles = arrays.window_hashes(padded, width)[starts]
        offsets = arrays.run_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        distinct_mask = arrays.run_start_mask(shingles, arrays.run_indices(counts))
        return arrays.run_sums(distinct_mask, offsets), shingles[distinct_mask]
