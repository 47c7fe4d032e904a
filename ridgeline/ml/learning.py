"""Train decision trees on a split of the archive and evaluate them on the holdout set."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    percentile_approx,
    struct,
    transform,
    when,
    xxhash64,
)

from ridgeline.functions.values import is_finite
from ridgeline.operators.columns import alias_columns
from ridgeline.operators.joins import lookup_join
from ridgeline.operators.ordered import last_per_key
from ridgeline.runtime.scratch import checkpoint
from ridgeline.sources.sinks import write_parquet

log = logging.getLogger(__name__)

MAX_TRAINING_ROWS = 50_000

# Lower than any real feature value, so that a tree can split on missing values.
_MISSING_SENTINEL = -1e6

_TREE_PARAMS = {"maxDepth": 6, "maxBins": 64, "seed": 0}
# Entropy splits a node's classes evenly, whereas Gini would isolate one class per split.
_CLASSIFIER_PARAMS = {
    **_TREE_PARAMS,
    "maxDepth": 8,
    "impurity": "entropy",
    "minInstancesPerNode": 4,
}


@dataclass(frozen=True)
class TrainingResult:
    """A training job's saved predictions and its single row of holdout metrics."""

    predictions: DataFrame
    evaluation: DataFrame


def held_out() -> Column:
    """Flag holdout rows. The split is by document, since rows within a document are correlated."""
    return (col("doc_key") % 5 == 0).alias("held_out")


def feature_vector(inputs: Sequence[Column | str]) -> Column:
    """Assemble the `features` vector, replacing null and non-finite values with a sentinel."""
    values = array(*inputs).cast("array<double>")
    filled = transform(
        values, lambda value: when(is_finite(value), value).otherwise(_MISSING_SENTINEL)
    )
    return array_to_vector(filled).alias("features")


def training_rows(df: DataFrame, target: str) -> DataFrame:
    """Return the rows outside the holdout set that have a non-null target."""
    return df.filter(~col("held_out") & col(target).isNotNull())


def classify(
    df: DataFrame, target: str, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Fit a classifier on `features` and add the string column `predicted_<target>`.

    The tree is fitted on at most `max_rows` training rows, sampled by hash. Every label in the
    sample is included, however rare. Predictions are null if there is no training data.
    """
    sample_df = training_rows(df, target).orderBy(xxhash64(*df.columns)).limit(max_rows)
    train_df = checkpoint(sample_df.select("features", target))
    if train_df.isEmpty():
        return df.withColumn(f"predicted_{target}", lit(None).cast("string"))
    indexer = StringIndexer(inputCol=target, outputCol="label").fit(train_df)
    model = DecisionTreeClassifier(**_CLASSIFIER_PARAMS).fit(
        indexer.transform(train_df)
    )
    decoder = IndexToString(
        inputCol="prediction",
        outputCol=f"predicted_{target}",
        labels=indexer.labelsArray[0],
    )
    return decoder.transform(model.transform(df)).select(
        *df.columns, f"predicted_{target}"
    )


def regress(df: DataFrame, target: str, label: Column) -> DataFrame:
    """Fit a regressor to `label` and add `predicted_<target>`, null without training data."""
    train_df = training_rows(df, target).select("features", label.alias("label"))
    if train_df.isEmpty():
        return df.withColumn(f"predicted_{target}", lit(None).cast("double"))
    model = DecisionTreeRegressor(
        predictionCol=f"predicted_{target}", **_TREE_PARAMS
    ).fit(train_df)
    return model.transform(df)


def accuracy_report(
    predictions: DataFrame, target: str, strata: Sequence[str] = ()
) -> DataFrame:
    """Compute holdout accuracy for the model and a per-stratum majority-class baseline."""
    df = predictions.withColumn("_stratum", struct(lit(0), *strata))
    counts = (
        training_rows(df, target)
        .groupBy("_stratum", col(target).alias("_guess"))
        .count()
    )
    majority_labels = last_per_key(counts, ["_stratum"], ["count", "_guess"])
    test_df = lookup_join(_test_rows(df, target), majority_labels, ["_stratum"])

    def accuracy(prediction_col: str) -> Column:
        return avg(col(prediction_col).eqNullSafe(col(target)).cast("double"))

    return test_df.agg(
        *alias_columns(
            held_out_rows=count("*"),
            accuracy=accuracy(f"predicted_{target}"),
            baseline_accuracy=accuracy("_guess"),
        )
    )


def error_report(predictions: DataFrame, target: str) -> DataFrame:
    """Compute holdout mean absolute error for the model and a training-median baseline."""
    median = training_rows(predictions, target).select(percentile_approx(target, 0.5))
    test_df = _test_rows(predictions, target).withColumn("_guess", median.scalar())
    return test_df.agg(
        *alias_columns(
            held_out_rows=count("*"),
            mean_error=avg(F.abs(col(f"predicted_{target}") - col(target))),
            baseline_error=avg(F.abs(col("_guess") - col(target))),
        )
    )


def publish_evaluation(
    predictions: DataFrame, evaluation: DataFrame, output_dir: str
) -> TrainingResult:
    """Write and log the evaluation metrics for predictions that have already been saved."""
    saved_df = write_parquet(evaluation, output_dir, "evaluation")
    log.info("Held-out results in %s: %s", output_dir, saved_df.first().asDict())
    return TrainingResult(predictions, saved_df)


def _test_rows(df: DataFrame, target: str) -> DataFrame:
    return df.filter(col("held_out") & col(target).isNotNull())
