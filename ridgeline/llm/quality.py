"""Document quality scoring using kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random features for
large-scale kernel machines", 2007). The normal equations are accumulated per partition, so training
uses every labelled row while only a small matrix is collected to the driver. Isotonic regression on
the leave-one-out scores then calibrates the scores into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, signum, stddev_pop

from ridgeline.llm import arrays
from ridgeline.llm.corpus import deduplicate_labels, apply_text_udf, select_text_rows
from ridgeline.llm.words import NON_SPACE, TokenizedTexts, byte_class, byte_class_mask
from ridgeline.runtime.scratch import checkpoint

_BYTE_SHARES = {
    "capitals": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "line_ends": byte_class(rb"\n"),
    "stops": byte_class(rb"[.,]"),
    "symbols": byte_class(rb"[^0-9A-Za-z\x80-\xFF\s.,]"),
}
STATISTICS = (
    *_BYTE_SHARES,
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "echoed_words",
    "repeated_pairs",
)

_BATCH_ROWS = 4096
_MAX_Z_SCORE = 4.0
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class FourierFeatureMap:
    """Maps statistics to features whose dot products approximate a Gaussian kernel."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: pa.StructArray) -> np.ndarray:
        values = np.column_stack([column.to_numpy() for column in statistics.flatten()])
        z_scores = np.clip(
            (values - self.mean) / self.deviation, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        phases = z_scores @ self.frequencies
        return np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(phases.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression `weights` and a monotonic calibration curve from scores to probabilities."""

    features: FourierFeatureMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each row of statistics."""
        raw_scores = self.features(statistics) @ self.weights
        return pa.array(np.interp(raw_scores, self.knots, self.probabilities))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and `statistics` struct (all zeros for null or empty text).

    Texts are not truncated. Each input row produces one output row, even if its id is null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    statistics = apply_text_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )
    return select_text_rows(docs).select("doc_id", statistics.alias("statistics"))


def train_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    num_frequencies: int = 128,
    bandwidth: float = 4.0,
    reg_param: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on every row from `compute_document_statistics` that has a match in `labels`.

    `bandwidth` is the kernel bandwidth, in standard deviations of the statistics. Each frequency
    produces two features. Null labels are dropped, and a duplicated id is labelled 1 if any of its
    rows is. If there are no labels, the model always predicts 0.5.
    """
    examples = checkpoint(
        doc_stats.join(deduplicate_labels(labels, label_col), "doc_id").drop("doc_id")
    )
    columns = [col("statistics")[name] for name in STATISTICS]
    moments = examples.agg(*map(avg, columns), *map(stddev_pop, columns)).first()
    mean, stddev = np.nan_to_num(np.array(moments, float)).reshape(2, -1)
    frequencies = (
        np.random.default_rng(seed).normal(size=(len(STATISTICS), num_frequencies))
        / bandwidth
    )
    features = FourierFeatureMap(mean, np.where(stddev > 1e-9, stddev, 1), frequencies)

    num_features = 2 * num_frequencies
    partial_sums = examples.mapInArrow(
        partial(_accumulate_normal_equations, features), "cell long, value double"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((num_features, num_features + 1))
    upper.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    gram = upper[:, :-1] + np.triu(upper[:, :-1], 1).T
    # Use eigendecomposition: OpenBLAS's threaded LU can deadlock in a process that forked the JVM.
    inverse = np.linalg.pinv(gram + reg_param * np.eye(num_features), hermitian=True)
    weights = inverse @ upper[:, -1]

    compute_loo_scores = partial(_leave_one_out_scores, features, weights, inverse)
    score_bins = examples.mapInArrow(
        compute_loo_scores, "step long, label int"
    ).groupBy("step")
    histogram = sorted(score_bins.agg(count("*"), F.sum("label")).collect()) or [
        (0, 2, 1)
    ]
    bins, counts, positives = np.array(histogram, float).T
    return QualityModel(
        features,
        weights,
        bins / _SCORE_STEPS,
        fit_isotonic_regression(positives, counts),
    )


def score_quality(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` from 0 to 1 to the output of `compute_document_statistics`.

    A text with no words scores 0. Rows are scored independently, regardless of id, and any existing
    `score` column is replaced.
    """

    def predict_probability(statistics: pa.Array) -> pa.Array:
        return model.score(statistics)

    score = arrow_udf(predict_probability, "double")("statistics")
    return doc_stats.withColumn("score", score * signum("statistics.log_words"))


def fit_isotonic_regression(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to `totals / weights` by pooling adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for total, weight in zip(totals, weights):
        length = 1
        while pools and pools[-1][0] * weight > total * pools[-1][1]:
            prev_total, prev_weight, prev_length = pools.pop()
            total, weight, length = (
                total + prev_total,
                weight + prev_weight,
                length + prev_length,
            )
        pools.append((total, weight, length))
    return np.repeat(
        [total / weight for total, weight, _ in pools], [pool[2] for pool in pools]
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts, NON_SPACE)
    byte_counts = np.maximum(np.diff(words.bounds), 1)
    word_counts = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return arrays.run_sums(values, words.first) / word_counts

    def byte_fraction(members: bytes) -> np.ndarray:
        positions = np.flatnonzero(byte_class_mask(words.data, members))
        return np.diff(np.searchsorted(positions, words.bounds)) / byte_counts

    distinct_bigram_counts, _ = words.shingle_sets(2)
    return arrays.records(
        **{
            name: np.sqrt(byte_fraction(members))
            for name, members in _BYTE_SHARES.items()
        },
        log_words=np.log1p(words.counts),
        log_word_length=np.log1p(average_over_words(word_lengths)),
        short_words=average_over_words(word_lengths <= 3),
        long_words=average_over_words(word_lengths >= 12),
        echoed_words=average_over_words(
            ~arrays.run_start_mask(words.hashes(), words.text)
        ),
        repeated_pairs=np.maximum(words.counts - 1 - distinct_bigram_counts, 0)
        / word_counts,
    )


def _iter_labelled_features(
    features: FourierFeatureMap, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            rows = batch.slice(start, _BATCH_ROWS)
            yield features(rows["statistics"]), rows["label"].to_numpy()


def _accumulate_normal_equations(
    features: FourierFeatureMap, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of the partition's X'X, with X'y appended as the last column."""
    sums = sum(
        x.T @ np.column_stack([x, y])
        for x, y in _iter_labelled_features(features, batches)
    )
    if isinstance(sums, np.ndarray):
        cells = np.flatnonzero(np.triu(np.ones(sums.shape, bool)))
        yield pa.record_batch({"cell": cells, "value": sums.flat[cells]})


def _leave_one_out_scores(
    features: FourierFeatureMap,
    weights: np.ndarray,
    inverse: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each row's leave-one-out score, clipped to [-1, 2], in integer thousandths."""
    for x, y in _iter_labelled_features(features, batches):
        leverage = ((x @ inverse) * x).sum(1)
        score = np.clip((x @ weights - leverage * y) / (1 - leverage), -1, 2)
        yield pa.record_batch(
            {"step": np.rint(score * _SCORE_STEPS).astype(np.int64), "label": y}
        )
