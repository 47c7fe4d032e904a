"""Detect toxic spans with a conditional random field (CRF) and use them to score documents.

Labels are document-level, so training first derives token labels. A cue is a word or prefix that
occurs in many distinct contexts in toxic documents and rarely in clean ones. Tokens that match a
cue in a toxic document are labelled toxic, and all others non-toxic. The CRF is trained on those
labels, and a logistic regression maps its marginals to a document score.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    least,
    lit,
    log,
    size,
    try_divide,
    xxhash64,
)

from ridgeline.llm import arrays, crf
from ridgeline.llm.corpus import (
    deduplicate_labels,
    apply_text_udf,
    select_text_rows,
    row_struct,
)
from ridgeline.llm.words import ALPHANUMERIC, TokenizedTexts
from ridgeline.runtime.scratch import checkpoint

_PREFIX_LENGTHS = (3, 5, 7)
_MIN_CUE_PRECISION = 0.7
_MIN_CUE_SIGNIFICANCE = 9.0
_SEGMENT_WORDS = 8
_MIN_MARGINAL_PROBABILITY = 0.05

_PREDICTION_SCHEMA = (
    "score double, spans array<struct<start: long, end: long, probability: double>>"
)


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF: one weight per named word feature, a bias and a transition weight (`cohesion`)."""

    features: pa.StringArray
    weights: np.ndarray
    bias: float
    cohesion: float

    @classmethod
    def fit(
        cls, words: TokenizedTexts, tags: np.ndarray, penalty: float = 0.05
    ) -> "SpanTagger":
        """Fit the CRF on labelled tokens, where `tags` marks each word as toxic or not."""
        features, names = _token_features(words)
        return cls(
            names, *crf.fit(features, arrays.run_start_mask(words.text), tags, penalty)
        )

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability that each word is toxic, given its full text."""
        word_ids, vocabulary = words.numbered()
        feature_ids = arrays.index_in(_word_features(vocabulary), self.features)
        weights_by_type = np.append(self.weights, 0)[feature_ids].reshape(
            1 + len(_PREFIX_LENGTHS), -1
        )
        scores = weights_by_type.sum(0)[word_ids] + self.bias
        return crf.marginals(scores, arrays.run_start_mask(words.text), self.cohesion)[
            0
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic regression weights that map its marginals to a text score."""

    tagger: SpanTagger
    curve: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `score` and its `spans` of words with toxicity probability above 0.5."""
        words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
        probs = self.tagger.marginals(words)
        score = _sigmoid(_summary_features(words, probs) @ self.curve) * (
            words.counts > 0
        )
        return arrays.records(score=score, spans=_extract_toxic_spans(words, probs))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_documents: int = 20_000,
    max_cue_segments: int = 10_000,
    max_non_cue_segments: int = 20_000,
) -> ToxicityModel:
    """Train on the documents that have a row in `labels` (`doc_id` and the `label_col` column).

    Training samples at most `max_documents` labelled documents, untruncated, and extracts all their
    cues. The CRF is fitted on eight-word segments of them: at most `max_cue_segments` with a cue
    and `max_non_cue_segments` without. All three samples are selected by hash. Null labels are
    dropped, a duplicate id is toxic if any of its rows is, and identical texts are deduplicated.
    Other columns are ignored. Without toxic examples, as with empty input, scores stay below 0.5.
    """
    sampled_labels = (
        deduplicate_labels(labels, label_col)
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    labelled = (
        select_text_rows(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    deduplicated = labelled.groupBy("text").agg(F.max("label").alias("label"))
    sample = checkpoint(deduplicated.repartition(num_partitions, "text"))

    cues = _select_cue_features(sample)
    segments = _sample_segments(
        sample, cues, {True: max_cue_segments, False: max_non_cue_segments}
    )
    words = TokenizedTexts(segments["text"], ALPHANUMERIC)
    in_toxic_doc = segments["label"].to_numpy().astype(bool)[words.text]
    tagger = SpanTagger.fit(words, _has_cue(words, cues) & in_toxic_doc)

    summary_col = apply_text_udf(
        partial(_summary_feature_lists, tagger), "array<double>"
    ).alias("summary")
    summary_df = sample.select(xxhash64("text").alias("order"), summary_col, "label")
    train_table = checkpoint(summary_df).orderBy("order").limit(max_documents).toArrow()
    features = pc.list_flatten(train_table["summary"]).to_numpy().reshape(-1, 5)
    return ToxicityModel(
        tagger, _fit_logistic_regression(features, train_table["label"].to_numpy())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `doc_id`, its `score` from 0 to 1, and its toxic `spans`.

    A span has half-open code point offsets `start` and `end`, and the mean `probability` of its
    words. Texts are never truncated. A null text or one with no words scores 0. Each input row
    yields one output row, even with a null or duplicate id, so empty input gives empty output.
    Other columns are ignored.
    """
    return (
        select_text_rows(docs)
        .select("doc_id", _prediction_column(model).alias("v"))
        .select("doc_id", "v.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep documents that score below `threshold`, preserving all columns regardless of name."""
    df = select_text_rows(docs, row_struct())
    return df.filter(_prediction_column(model)["score"] < threshold).select("row.*")


def _prediction_column(model: ToxicityModel) -> Column:
    return apply_text_udf(model.judge, _PREDICTION_SCHEMA)


def _word_features(words: pa.StringArray) -> pa.StringArray:
    """Return the lowercased words, then their prefix features such as "3:abc", grouped by length."""
    lowercased = pc.utf8_lower(words)
    prefixes = [
        pc.binary_replace_slice(
            pc.utf8_slice_codeunits(lowercased, 0, length), 0, 0, f"{length}:"
        )
        for length in _PREFIX_LENGTHS
    ]
    return pa.concat_arrays([lowercased, *prefixes])


def _token_features(words: TokenizedTexts) -> tuple[np.ndarray, pa.StringArray]:
    """Return feature ids with shape (feature types, words), and the feature names they index."""
    word_ids, vocabulary = words.numbered()
    encoded = _word_features(vocabulary).dictionary_encode()
    ids_by_type = encoded.indices.to_numpy().reshape(1 + len(_PREFIX_LENGTHS), -1)
    return ids_by_type[:, word_ids], encoded.dictionary


def _has_cue(words: TokenizedTexts, cues: pa.StringArray) -> np.ndarray:
    features, names = _token_features(words)
    return (arrays.index_in(names, cues) >= 0)[features].any(0)


def _select_cue_features(sample: DataFrame) -> pa.StringArray:
    """Select features whose toxic-class precision is high and significantly above the base rate.

    Toxic occurrences count once per distinct context, so near-duplicates of one toxic document do
    not turn all its words into cues. The sample is bounded, so the collected cues are too.
    """
    doc_count, toxic_doc_count = sample.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    base_rate = (toxic_doc_count + 1) / (doc_count + 2)
    occurrences = sample.mapInArrow(
        _feature_occurrences, "feature string, before long, after long, clean long"
    )
    context_count = least(size(collect_set("before")), size(collect_set("after")))
    counts = occurrences.groupBy("feature").agg(
        context_count.alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    precision = try_divide(toxic, toxic + clean)
    clean_term = coalesce(clean * log((1 - precision) / (1 - base_rate)), lit(0))
    candidates = counts.filter(
        precision >= max(_MIN_CUE_PRECISION, base_rate)
    ).withColumn("evidence", toxic * log(precision / base_rate) + clean_term)
    cues = candidates.filter(col("evidence") >= _MIN_CUE_SIGNIFICANCE).select("feature")
    return arrays.plain(cues.toArrow()["feature"]).cast(pa.string())


def _feature_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's clean document count and its first context in each toxic document."""
    for batch in arrays.chunked(batches, 2 * arrays.CHUNK_BYTES):
        words = TokenizedTexts(batch["text"], ALPHANUMERIC, lower=True)
        features, names = _token_features(words)
        hashes = words.hashes().view(np.int64)
        is_text_start = arrays.run_start_mask(words.text)
        prev_hashes = np.roll(hashes, 1) * ~is_text_start
        next_hashes = np.roll(hashes * ~is_text_start, -1)
        is_toxic = batch["label"].to_numpy().astype(bool)[words.text]
        for ids in features:
            _, first = np.unique(words.text * len(names) + ids, return_index=True)
            toxic_idx, (clean_ids, counts) = first[is_toxic[first]], np.unique_counts(
                ids[first[~is_toxic[first]]]
            )
            null_contexts = pa.nulls(len(clean_ids), pa.int64())
            yield pa.record_batch(
                {
                    "feature": names.take(np.append(ids[toxic_idx], clean_ids)),
                    "before": pa.concat_arrays(
                        [pa.array(prev_hashes[toxic_idx]), null_contexts]
                    ),
                    "after": pa.concat_arrays(
                        [pa.array(next_hashes[toxic_idx]), null_contexts]
                    ),
                    "clean": np.append(np.zeros(len(toxic_idx), np.int64), counts),
                }
            )


def _sample_segments(
    sample: DataFrame, cues: pa.StringArray, limits: Mapping[bool, int]
) -> pa.Table:
    """Sample distinct segments by lowest hash, with separate limits for cue and non-cue segments."""
    schema = "text string, label int, cued boolean, draw long"
    segments = checkpoint(
        sample.mapInArrow(partial(_extract_segments, cues, limits), schema).distinct()
    )
    cue_df, non_cue_df = (
        segments.filter(col("cued") == stratum)
        .orderBy("draw", "text", "label")
        .limit(limit)
        for stratum, limit in limits.items()
    )
    return cue_df.union(non_cue_df).toArrow()


def _extract_segments(
    cues: pa.StringArray, limits: Mapping[bool, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield short segments with their document's label, if their hash is in the running bottom-k."""
    bottom_k = dict.fromkeys(limits, np.zeros(0, np.int64))
    for batch in arrays.chunked(batches):
        words = TokenizedTexts(batch["text"], ALPHANUMERIC, lower=True)
        first, last = arrays.runs(
            words.place(np.arange(len(words))) % _SEGMENT_WORDS == 0
        )
        offsets = np.append(first, len(words))
        hashes = arrays.run_sums(words.hashes(), offsets, np.uint64).view(np.int64)
        has_cue, keep_mask = arrays.run_sums(
            _has_cue(words, cues), offsets
        ) > 0, np.zeros(len(hashes), bool)
        for stratum, limit in limits.items():
            bottom_k[stratum] = np.union1d(
                bottom_k[stratum], hashes[has_cue == stratum]
            )[:limit]
            keep_mask |= (has_cue == stratum) & np.isin(hashes, bottom_k[stratum])
        first, last, has_cue, hashes = (
            values[keep_mask] for values in (first, last, has_cue, hashes)
        )
        text = words.passages(first, last)
        label = batch["label"].take(words.text[first])
        yield pa.record_batch(
            {"text": text, "label": label, "cued": has_cue, "draw": hashes}
        )


def _summary_features(words: TokenizedTexts, probs: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, length, and expected toxic word count, presence and density.

    Small marginals are ignored because they would accumulate over a long clean text.
    """
    expected_count = arrays.run_sums(
        probs * (probs > _MIN_MARGINAL_PROBABILITY), words.first, np.float64
    )
    density = np.log1p(100 * expected_count / np.maximum(words.counts, 1))
    length = np.log1p(words.counts) - 5
    return np.column_stack(
        [
            np.ones(len(length)),
            length,
            np.log1p(expected_count),
            -np.expm1(-expected_count),
            density,
        ]
    )


def _summary_feature_lists(tagger: SpanTagger, texts: pa.Array) -> pa.ListArray:
    words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
    features = _summary_features(words, tagger.marginals(words))
    return arrays.build_list_array(
        np.full(len(features), features.shape[1]), features.ravel()
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.3
) -> np.ndarray:
    """Fit by damped Newton steps, with an L2 penalty towards a prior that most documents are clean."""
    prior = np.append(-2.0, np.zeros(features.shape[1] - 1))
    weights = prior.copy()
    for _ in range(60):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (labels - probs) - penalty * (weights - prior)
        neg_hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + penalty * np.eye(len(prior))
        step = np.linalg.solve(neg_hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return weights


def _extract_toxic_spans(words: TokenizedTexts, probs: np.ndarray) -> pa.ListArray:
    toxic_idx = np.flatnonzero(probs > 0.5)
    first, last = arrays.runs(
        arrays.run_start_mask(
            toxic_idx - np.arange(len(toxic_idx)), words.text[toxic_idx]
        )
    )
    prob_sums = arrays.run_sums(
        probs[toxic_idx], np.append(first, len(toxic_idx)), np.float64
    )
    text_idx = words.text[toxic_idx[first]]
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )

    def to_codepoint_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_codepoint_offsets(words.bounds[text_idx])
    spans = arrays.records(
        start=to_codepoint_offsets(words.starts[toxic_idx[first]]) - text_starts,
        end=to_codepoint_offsets(words.ends[toxic_idx[last]]) - text_starts,
        probability=prob_sums / (last - first + 1),
    )
    return arrays.build_list_array(
        np.bincount(text_idx, minlength=len(words.counts)), spans
    )
