"""Benchmark decontamination by fuzzy matching, allowing word substitutions, insertions and deletions.

An item that allows k word edits is split into k + 1 segments. Any passage within k edits contains
at least one segment unchanged, so only the regions around exact segment matches need verification.
Verification uses the bit-parallel edit distance of Myers, "A fast bit-vector algorithm for
approximate string matching based on dynamic programming", 1999.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_sort, coalesce, col, collect_set

from ridgeline.llm import arrays
from ridgeline.llm.corpus import (
    ROW_KEY,
    search_in_broadcast_blocks,
    select_text_rows,
    without,
)
from ridgeline.llm.words import ALPHANUMERIC, NON_SPACE, TokenizedTexts
from ridgeline.operators.joins import lookup_join

ITEM_BLOCK_BYTES = 8 * 2**20

_MATCH_SCHEMA = (
    "doc_id long, text_key int, item_id long, distance long, start long, end long"
)
_PREFILTER_BITS = 22

# One character, plus its combining marks, from a script written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Yi}]\pM*"
)
# Format characters such as the soft hyphen, except the zero-width space, which separates words.
_INVISIBLE_CHAR_PATTERN = r"[^\P{Cf}\x{200B}]"
_WORD_SEPARATOR_PATTERN = r"[^\pL\pN\pM]\pM*"


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Find passages that approximately match a benchmark item; `items` has `item_id` and `text`.

    Words are runs of Unicode letters and digits, compared after NFKC normalisation and case
    folding. In scripts without spaces, each character is a word. The maximum edit distance is
    `error_rate` times the item's word count, rounded down, so short items must match exactly. Only
    items with no words, including null items, can never match. Items are deduplicated; duplicate
    documents each produce their own matches. Other columns of both inputs are ignored, and the
    result is empty if either input is empty.

    Returns the row key, `item_id`, the `distance` in word edits, and the half-open word range
    from `start` to `end`. Where candidates overlap, the closest match is returned. The corpus is
    scanned once per `block_bytes` of items and is never shuffled.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate lies in [0, 1)")
    texts = select_text_rows(docs)
    item_texts = select_text_rows(
        items.select(col("item_id").alias("doc_id"), "text")
    ).drop("text_key")

    def search_block(block: Broadcast) -> DataFrame:
        return texts.mapInArrow(
            partial(_search_batches, block, error_rate), _MATCH_SCHEMA
        )

    return search_in_broadcast_blocks(
        item_texts.toDF("item_id", "text").distinct(), search_block, block_bytes
    )


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarise the output of `find_benchmark_matches`, with one row per row of `docs`.

    Returns `doc_id`, `contaminated`, `n_items`, `min_distance` and `item_ids`. Clean documents,
    which include all null or empty ones, have a null distance and an empty list. An item with a
    null id marks a document as contaminated, but is neither listed nor counted.
    """
    match_summary = matches.groupBy(*ROW_KEY).agg(
        F.min("distance").alias("min_distance"),
        array_sort(collect_set("item_id")).alias("ids"),
    )
    item_ids = coalesce("ids", array().cast("array<long>"))
    return lookup_join(
        select_text_rows(docs).drop("text"), match_summary, ROW_KEY
    ).select(
        "doc_id",
        col("min_distance").isNotNull().alias("contaminated"),
        F.size(item_ids).cast("long").alias("n_items"),
        "min_distance",
        item_ids.alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Drop the documents matched by `find_benchmark_matches`, preserving all columns."""
    return without(docs, find_benchmark_matches(docs, items, error_rate))


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the pattern's minimum edit distance to any substring, and the earliest end offset.

    One column of the distance matrix is stored as bit vectors of its positive and negative deltas.
    """
    match_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_or_neg = match_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


class _NormalisedWords:
    """Normalised texts as token ids (`numbers`) in a `vocabulary`, indexed like `TokenizedTexts`.

    Texts are first split on ASCII punctuation and whitespace. Only the distinct non-ASCII tokens
    are then normalised and split further.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        raw_tokens = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
        raw_ids, raw_vocabulary = raw_tokens.numbered()
        is_non_ascii = pc.invert(pc.string_is_ascii(raw_vocabulary))
        normalised = _normalise_text(raw_vocabulary.filter(is_non_ascii))
        subtokens = TokenizedTexts(
            pc.replace_with_mask(raw_vocabulary, is_non_ascii, normalised), NON_SPACE
        )
        (subtoken_ids, self.vocabulary), sizes = (
            subtokens.numbered(),
            subtokens.counts.take(raw_ids),
        )
        self.numbers = subtoken_ids.take(
            arrays.ranges(subtokens.first.take(raw_ids), sizes)
        )
        self.counts = arrays.run_sums(sizes, raw_tokens.first)
        self.first, self.text = arrays.run_offsets(self.counts), arrays.run_indices(
            self.counts
        )


class _PieceIndex:
    """Hash index of benchmark item segments, using token ids from the items' vocabulary."""

    def __init__(self, texts: pa.ChunkedArray, error_rate: float):
        words = _NormalisedWords(texts)
        self._numbers = words.numbers
        self._vocabulary = words.vocabulary
        self._first = words.first.tolist()
        self._sizes = words.counts.tolist()
        rate = Fraction(str(error_rate))
        self._budgets = [int(rate * size) for size in self._sizes]

        segments_by_length = defaultdict(list)
        for item_idx, (size, max_edits) in enumerate(zip(self._sizes, self._budgets)):
            if size:
                for start, end in pairwise(
                    size * i // (max_edits + 1) for i in range(max_edits + 2)
                ):
                    segments_by_length[end - start].append((item_idx, start))
        self._lengths = list(segments_by_length)
        self._pieces = defaultdict(list)
        for length, segments in segments_by_length.items():
            hashes = arrays.window_hashes(arrays.splitmix64(self._numbers), length)
            for item_idx, start in segments:
                self._pieces[int(hashes[self._first[item_idx] + start])].append(
                    (item_idx, start)
                )
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[_prefilter_slots(np.array(list(self._pieces), np.uint64))] = True

    def matches(
        self, words: _NormalisedWords
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, distance, start, end) for each region matching its item."""
        token_ids = arrays.index_in_large(words.vocabulary, self._vocabulary).take(
            words.numbers
        )
        for text_idx, item_idx, start, end in self._regions(words, token_ids):
            pattern = self._numbers[
                self._first[item_idx] : self._first[item_idx + 1]
            ].tolist()
            region = token_ids[start:end].tolist()
            distance, match_end = find_best_match_end(pattern, region)
            if distance <= self._budgets[item_idx]:
                _, length = find_best_match_end(pattern[::-1], region[:match_end][::-1])
                end = start + match_end - words.first[text_idx]
                yield text_idx, item_idx, distance, end - length, end

    def _regions(
        self, words: _NormalisedWords, token_ids: np.ndarray
    ) -> list[list[int]]:
        """Return [text index, item index, start, end] around segment matches, merging overlaps."""
        token_hashes = arrays.splitmix64(token_ids)
        alignments = set()
        for length in self._lengths:
            hashes = arrays.window_hashes(token_hashes, length)
            hits = np.flatnonzero(self._sieve[_prefilter_slots(hashes)])
            for position, text_idx, window_hash in zip(
                hits.tolist(), words.text[hits].tolist(), hashes[hits].tolist()
            ):
                alignments.update(
                    (text_idx, i, position - offset)
                    for i, offset in self._pieces.get(window_hash, ())
                )
        regions: list[list[int]] = []
        for text_idx, item_idx, aligned_start in sorted(alignments):
            start = max(aligned_start - self._budgets[item_idx], words.first[text_idx])
            end = min(
                aligned_start + self._sizes[item_idx] + self._budgets[item_idx],
                words.first[text_idx + 1],
            )
            if (
                regions
                and regions[-1][:2] == [text_idx, item_idx]
                and start < regions[-1][3]
            ):
                regions[-1][3] = end
            else:
                regions.append([text_idx, item_idx, start, end])
        return regions


def _normalise_text(tokens: pa.StringArray) -> pa.StringArray:
    """Apply NFKC and case folding, strip invisible characters, and separate words with spaces."""

    def fold_case(token: str) -> str:
        # Upper-casing first and dropping the combining dot also unifies the Turkish i variants.
        casefolded = unicodedata.normalize("NFKC", token).upper().casefold()
        return unicodedata.normalize(
            "NFKC", casefolded.replace("i\N{COMBINING DOT ABOVE}", "i")
        )

    normalised = pa.array(map(fold_case, tokens.to_pylist()), pa.string())
    for pattern, replacement in (
        (_INVISIBLE_CHAR_PATTERN, ""),
        (_WORD_SEPARATOR_PATTERN, " "),
        (_UNSPACED_SCRIPT_PATTERN, r" \0 "),
    ):
        normalised = pc.replace_substring_regex(normalised, pattern, replacement)
    return normalised


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


def _search_batches(
    block: Broadcast, error_rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = _PieceIndex(block.value["text"], error_rate)
    item_ids = arrays.plain(block.value["item_id"])
    for batch in arrays.chunked(batches):
        matches = list(index.matches(_NormalisedWords(batch["text"])))
        text_idx, item_idx, distance, start, end = (
            np.array(matches, np.int64).reshape(-1, 5).T
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(text_idx) for name in ROW_KEY},
                "item_id": item_ids.take(item_idx),
                "distance": distance,
                "start": start,
                "end": end,
            }
        )
