"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window's minimiser is the smallest hash of its short word n-grams, so identical windows share a
minimiser and adjacent windows usually do. Consecutive windows with the same minimiser are shuffled
to its bucket as one string (a super-k-mer) instead of one string per window, for a total of about
three times the input size. Within a bucket, windows are sorted and compared word by word; hashes
only bring candidates together. The technique comes from k-mer counting (Li et al., "Memory
efficient minimum substring partitioning", 2013).
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    when,
)

from ridgeline.llm import arrays
from ridgeline.llm.buckets import apply_in_buckets
from ridgeline.llm.corpus import (
    ROW_KEY,
    apply_text_udf,
    materialise,
    select_text_rows,
    row_struct,
)
from ridgeline.llm.words import NON_SPACE, TokenizedTexts
from ridgeline.operators.joins import lookup_join
from ridgeline.runtime.scratch import fresh_folder

BUCKET_WORDS = 1_500_000

_MINIMISER_WORDS = 3
_WINDOWS_PER_STRING = 64
_MAX_DOC_ID = 2**63 - 1

_SUPER_KMER_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_key": pa.int32(),
        "start": pa.int32(),
        "words": pa.string(),
    }
)
_SPAN_SCHEMA = "doc_id long, text_key int, start int, end int, undecided string"
_DEDUP_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


def dedup_substrings(
    docs: DataFrame, window: int = 13, bucket_words: int = BUCKET_WORDS
) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller id.

    Returns `doc_id`, `n_words`, `n_removed`, the `removed` half-open ranges of word positions, and
    the remaining `text`. Each word is removed along with its trailing whitespace. Words are split
    on ASCII whitespace and compared exactly, and windows are matched against the original input.

    Duplicates within a document or between rows with the same id are kept. A null id is treated as
    the largest id and a null text as empty. Texts shorter than the window are unchanged.
    `bucket_words` is the approximate number of words per bucket and does not affect the result.
    Other columns are ignored, and empty input produces empty output.
    """
    deduped = _with_dedup_result(
        docs, struct("doc_id").alias("row"), window, bucket_words
    )
    return deduped.select("row.doc_id", "cut.*")


def remove_duplicate_substrings(docs: DataFrame, window: int = 13) -> DataFrame:
    """Deduplicate each document's text as in `dedup_substrings`, preserving all columns.

    Documents with every word removed are dropped. Those with no words removed are unchanged, even
    if null or empty. If an `n_chars` column exists, it is updated to match the new text.
    """
    deduped = _with_dedup_result(docs, row_struct(), window, BUCKET_WORDS)
    is_unchanged = col("cut.n_removed") == 0
    row = col("row").withField(
        "text", when(col("row.text").isNotNull(), col("cut.text"))
    )
    if "n_chars" in docs.columns:
        length = F.length("cut.text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    retained = deduped.filter(
        is_unchanged | (col("cut.n_removed") < col("cut.n_words"))
    )
    return retained.select(row.alias("row")).select("row.*")


def _with_dedup_result(
    docs: DataFrame, row: Column, window: int, bucket_words: int
) -> DataFrame:
    """Return each document's `row` struct, with its text blanked, and its dedup result as `cut`."""
    if window < 1:
        raise ValueError("A window has at least one word")
    blank_text = when(col("text").isNotNull(), lit(""))
    texts = select_text_rows(
        docs, row.withField("text", blank_text).alias("row")
    ).withColumn("doc_id", coalesce("doc_id", lit(_MAX_DOC_ID)))
    spans = _find_duplicate_spans(texts.drop("row"), window, bucket_words)
    spans_by_row = spans.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    joined = texts.join(spans_by_row.hint("merge"), ROW_KEY, "left")
    return joined.select(
        "row",
        explode(
            array(apply_text_udf(_remove_spans, _DEDUP_RESULT_SCHEMA, "spans"))
        ).alias("cut"),
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, bucket_words: int
) -> DataFrame:
    """Find half-open word ranges that also appear in an earlier document. Ranges may overlap."""
    rows_per_bucket = 2 * bucket_words // (3 * window) + 1
    spans = apply_in_buckets(
        texts,
        partial(_super_kmers, window),
        _SUPER_KMER_SCHEMA,
        rows_per_bucket,
        partial(_find_bucket_duplicates, window),
        _SPAN_SCHEMA,
    )
    spans = materialise(spans, fresh_folder(texts.sparkSession, "repeats"))
    # When a minimiser is split across buckets, each bucket leaves only its earliest document per
    # window unresolved. Compare those globally.
    unresolved = spans.filter(col("undecided").isNotNull())
    doc_id_ranges = unresolved.groupBy("undecided").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    first_occurrences = doc_id_ranges.filter(col("earliest") < col("latest")).drop(
        "latest"
    )
    joined = lookup_join(unresolved, first_occurrences, ["undecided"], "inner")
    duplicates = joined.filter(col("doc_id") > col("earliest")).drop("earliest")
    return spans.filter(col("undecided").isNull()).union(duplicates).drop("undecided")


def _super_kmers(
    window: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the hashed minimiser and super-k-mer for each run of windows sharing a minimiser."""
    words = TokenizedTexts(batch["text"], NON_SPACE)
    ngram_size = min(_MINIMISER_WORDS, window)
    min_hashes = arrays.window_hashes(words.hashes(), ngram_size)
    width = 1
    while step := min(width, window - ngram_size + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    starts = words.window_starts(window)
    minimisers = min_hashes[starts]
    text_indices = words.text[starts]
    positions = words.place(starts)
    first, last = arrays.runs(arrays.run_start_mask(minimisers, text_indices))
    # Split long runs, since a text that repeats a single word has one minimiser throughout.
    chunk_counts = (last - first) // _WINDOWS_PER_STRING + 1
    first = np.repeat(first, chunk_counts) + _WINDOWS_PER_STRING * arrays.ranges(
        0, chunk_counts
    )
    last = np.minimum(np.repeat(last, chunk_counts), first + _WINDOWS_PER_STRING - 1)
    columns = [
        *(batch[name].take(text_indices[first]) for name in ROW_KEY),
        positions[first].astype(np.int32),
        words.passages(starts[first], starts[last] + window - 1),
    ]
    return arrays.splitmix64(minimisers[first]), pa.record_batch(
        columns, schema=_SUPER_KMER_SCHEMA
    )


def _find_candidate_windows(
    window: int, bucket: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and word offset of each window with a repeated hash or a split key."""
    hashes, counts = [], []
    for chunk in arrays.text_chunks(bucket["words"]):
        words = TokenizedTexts(bucket["words"][chunk], NON_SPACE)
        hashes.append(
            arrays.window_hashes(words.hashes(), window)[words.window_starts(window)]
        )
        counts.append(words.counts - window + 1)
    _, hash_indices, hash_counts = np.unique(
        np.concatenate(hashes), return_inverse=True, return_counts=True
    )
    window_counts = np.concatenate(counts)
    is_candidate = (hash_counts > 1)[hash_indices] | np.repeat(
        bucket["split"].to_numpy(), window_counts
    )
    return (
        arrays.run_indices(window_counts)[is_candidate],
        arrays.ranges(0, window_counts)[is_candidate],
    )


def _find_bucket_duplicates(window: int, bucket: pa.Table) -> pa.Table:
    """Find the spans that duplicate an earlier document in this bucket.

    For split keys, also return each window's earliest local occurrences, to be resolved globally.
    """
    row_indices, offsets = _find_candidate_windows(window, bucket)
    candidate_rows, row_indices = np.unique(row_indices, return_inverse=True)
    bucket = bucket.take(candidate_rows)
    words = TokenizedTexts(bucket["words"], NON_SPACE)
    is_split = bucket["split"].to_numpy()
    word_ids, vocabulary = words.numbered()
    starts = words.first[row_indices] + offsets
    doc_ids = bucket["doc_id"].to_numpy()[words.text[starts]]
    word_id_columns = [word_ids[starts + step] for step in range(window)]
    order = np.lexsort([doc_ids, *word_id_columns])
    starts, doc_ids = starts[order], doc_ids[order]
    is_group_start = arrays.run_start_mask(
        *(column[order] for column in word_id_columns)
    )
    is_duplicate = doc_ids > doc_ids[is_group_start][np.cumsum(is_group_start) - 1]

    def build_spans(
        first: np.ndarray, last: np.ndarray, unresolved_texts: pa.Array
    ) -> pa.Table:
        rows = bucket.select([*ROW_KEY, "start"]).take(words.text[first])
        start = (rows["start"].to_numpy() + words.place(first)).astype(np.int32)
        end = (start + last - first + window).astype(np.int32)
        key_columns = {name: rows[name] for name in ROW_KEY}
        return pa.table(
            {**key_columns, "start": start, "end": end, "undecided": unresolved_texts}
        )

    dup_starts = np.sort(starts[is_duplicate])
    first, last = arrays.runs(
        arrays.run_start_mask(
            dup_starts - np.arange(len(dup_starts)), words.text[dup_starts]
        )
    )
    unresolved_starts = starts[~is_duplicate & is_split[words.text[starts]]]
    window_words = vocabulary.take(
        word_ids[unresolved_starts[:, None] + np.arange(window)].ravel()
    )
    window_texts = pc.binary_join(
        arrays.build_list_array(np.full(len(unresolved_starts), window), window_words),
        " ",
    )
    dup_spans = build_spans(
        dup_starts[first], dup_starts[last], pa.nulls(len(first), pa.string())
    )
    return pa.concat_tables(
        [dup_spans, build_spans(unresolved_starts, unresolved_starts, window_texts)]
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = TokenizedTexts(texts, NON_SPACE)
    base_offsets = np.repeat(
        words.first[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        base_offsets + endpoint.to_numpy() for endpoint in spans.flatten().flatten()
    )
    dup_indices = np.flatnonzero(arrays.covered(starts, ends, len(words)))
    first, last = arrays.runs(
        arrays.run_start_mask(
            dup_indices - np.arange(len(dup_indices)), words.text[dup_indices]
        )
    )
    first = dup_indices[first]
    last = dup_indices[last]
    text_indices = words.text[first]

    next_word_starts = np.append(words.starts, len(words.data))[last + 1]
    byte_starts = words.starts[first]
    byte_ends = np.minimum(next_word_starts, words.bounds[text_indices + 1])
    data = b"".join(
        words.data[a:b]
        for a, b in zip([0, *byte_ends], [*byte_starts, len(words.data)])
    )
    span_counts = np.bincount(text_indices, minlength=len(texts))
    bounds = (
        words.bounds
        - arrays.run_offsets(byte_ends - byte_starts)[arrays.run_offsets(span_counts)]
    )
    removed_spans = arrays.records(start=words.place(first), end=words.place(last) + 1)
    return arrays.records(
        n_words=words.counts,
        n_removed=np.bincount(words.text[dup_indices], minlength=len(texts)),
        removed=arrays.build_list_array(span_counts, removed_spans),
        text=arrays.split_bytes(data, bounds, pa.string()),
    )
