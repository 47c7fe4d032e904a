"""Pipeline that turns raw documents into training sequences; part of `ridgeline.llm`.

Each stage takes the previous stage's output and a data directory containing the labels and the
benchmark. Every stage except the last preserves its input columns, regardless of their names. Null
or empty text passes every filter and is packed as a single end token. Rows with a null or duplicate
id are dropped only if their text fails a filter, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ridgeline.llm import queries
from ridgeline.llm.corpus import read_table, materialise
from ridgeline.llm.decontamination import drop_contaminated
from ridgeline.llm.jaccard import drop_near_duplicates
from ridgeline.llm.substrings import remove_duplicate_substrings
from ridgeline.llm.toxicity import drop_toxic
from ridgeline.operators.skew import repartition_small_scan
from ridgeline.runtime.scratch import fresh_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.7 or higher by a toxicity model trained on the labels in `sf_dir`."""
    model = queries.toxicity_model(spark, sf_dir)
    return drop_toxic(
        repartition_small_scan(docs, "doc_id"), model, queries.DECISION_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(repartition_small_scan(docs, "doc_id"))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13+ words also found in a lower-id document; drop documents this empties."""
    return remove_duplicate_substrings(repartition_small_scan(docs, "doc_id"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item with up to 20% of its words edited."""
    return drop_contaminated(
        repartition_small_scan(docs, "doc_id"), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return their chunks, packed into 2048-token sequences."""
    return queries.pack_training_documents(repartition_small_scan(docs, "doc_id"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Each stage writes a new Parquet table named after it under `output_dir`, which the next stage
    reads. `output_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    base_dir = output_dir or fresh_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
