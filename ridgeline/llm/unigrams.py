"""Score texts with a unigram model, as a baseline for evaluating language models."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10

from ridgeline.llm import arrays
from ridgeline.llm.corpus import ROW_KEY, materialise, select_text_rows
from ridgeline.llm.tallies import sum_over_keys
from ridgeline.llm.words import NON_SPACE, TokenizedTexts
from ridgeline.operators.columns import alias_columns
from ridgeline.runtime.scratch import fresh_folder

_CHUNK_BYTES = 4 * arrays.CHUNK_BYTES


@dataclass(frozen=True)
class WordCounts:
    """A materialised word frequency table (`word`, `uses`) and totals for the same corpus."""

    words: DataFrame
    texts: int
    tokens: int
    """Total word count, plus one end-of-text token per text."""
    distinct_tokens: int


def count_words(docs: DataFrame) -> WordCounts:
    """Count words across all documents, splitting on ASCII whitespace and lowercasing A-Z.

    A null or empty text contributes only its end-of-text token. Rows are not deduplicated.
    """
    texts = select_text_rows(docs).select("text")
    by_word = texts.mapInArrow(_count, "word string, uses long").groupBy("word")
    scratch_dir = fresh_folder(docs.sparkSession, "words")
    words = materialise(by_word.agg(F.sum("uses").alias("uses")), scratch_dir)
    (vocab_size, word_count), text_count = (
        words.agg(count("*"), F.sum("uses")).first(),
        texts.count(),
    )
    return WordCounts(
        words, text_count, (word_count or 0) + text_count, vocab_size + bool(text_count)
    )


def score_words(docs: DataFrame, counts: WordCounts) -> DataFrame:
    """Return each row's key, `n_tokens`, in-vocabulary token count `n_known`, and `base_score`.

    The score sums log10((c + 1) / (N + V + 1)) over the text's words and its end-of-text token,
    where c is the token's frequency, N the total token count and V the vocabulary size. Words are
    matched by value, never by hash. Each input row yields one output row, so empty input gives
    empty output. Other columns are ignored.
    """
    value_cols = alias_columns(known=lit(1).cast("long"), weight=log10(col("uses") + 1))
    lookup_df = counts.words.select(col("word").alias("key"), "uses", *value_cols)
    schema = "doc_id long, text_key int, n_tokens long"
    totals = sum_over_keys(select_text_rows(docs), _tokenize_batches, schema, lookup_df)
    log_denominator = math.log10(counts.tokens + counts.distinct_tokens + 1)
    score = (
        col("weight") + math.log10(counts.texts + 1) - col("n_tokens") * log_denominator
    )
    n_known = col("known") + int(counts.texts > 0)
    return totals.select(
        *ROW_KEY, "n_tokens", *alias_columns(n_known=n_known, base_score=score)
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunked(batches, _CHUNK_BYTES):
        words = TokenizedTexts(batch["text"], NON_SPACE, lower=True)
        yield pa.record_batch(
            pc.value_counts(words.strings()).flatten(), ["word", "uses"]
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    for batch in arrays.chunked(batches, _CHUNK_BYTES):
        words = TokenizedTexts(batch["text"], NON_SPACE, lower=True)
        metadata = batch.select(ROW_KEY).append_column(
            "n_tokens", pa.array(words.counts + 1)
        )
        yield metadata, arrays.build_list_array(words.counts, words.strings())
