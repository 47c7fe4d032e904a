"""Duplicate detection and site-level entity resolution for archived documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    min_by,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
)

from ridgeline.operators.components import connected_components
from ridgeline.operators.joins import lookup_join
from ridgeline.operators.skew import repartition_small_scan
from ridgeline.plans.entities import field
from ridgeline.runtime.scratch import checkpoint
from ridgeline.sources.tables import archive

# Matches the sign of a JSON -0.0 value. A quote directly after a word character ends a key;
# quotes inside strings are escaped, so string contents do not match.
_NEGATIVE_ZERO_SIGN = r'-(?<=\w":-)(?=0\.0[,}])'


def fingerprint(*columns: str) -> Column:
    """Return a SHA-256 hash of the columns for deep equality comparison.

    Spark's built-in hashes are unsuitable: they skip nulls and treat null and empty arrays alike.
    """
    normalized_json = regexp_replace(to_json(struct(*columns)), _NEGATIVE_ZERO_SIGN, "")
    return unhex(sha2(normalized_json, 256))


def find_duplicate_documents(documents_df: DataFrame) -> DataFrame:
    """Return documents that have exact duplicates, with the copy count and earliest-received key.

    Only fingerprints are shuffled, and each task first pre-aggregates its duplicates to one row.
    """
    content_columns = [
        c for c in documents_df.columns if c not in ("doc_key", "received_at")
    ]
    hashed_df = checkpoint(
        documents_df.select(
            "doc_key", "received_at", fingerprint(*content_columns).alias("fingerprint")
        )
    )
    groups_df = hashed_df.groupBy("fingerprint").agg(
        min_by("doc_key", struct("received_at", "doc_key")).alias("kept_doc_key"),
        count("*").alias("copies"),
    )
    duplicates_df = lookup_join(
        hashed_df, groups_df.filter(col("copies") > 1), ["fingerprint"], "inner"
    )
    return duplicates_df.select("doc_key", "kept_doc_key", "copies")


def group_sites(documents_df: DataFrame) -> DataFrame:
    """Group documents into connected components linked by shared installation or source IDs.

    Each installation's documents are first merged into one node, keyed by their minimum `doc_key`.
    Only sources spanning multiple nodes create edges, so the graph is far smaller than the archive.
    """
    df = documents_df.select("doc_key", field("installation_id"), field("source_id"))
    by_installation = df.dropna(subset="installation_id").groupBy("installation_id")
    df = lookup_join(
        df, by_installation.agg(F.min("doc_key").alias("head")), ["installation_id"]
    )
    df = checkpoint(
        df.select(
            "doc_key", "source_id", "head", coalesce("head", "doc_key").alias("node")
        )
    )

    nodes_df = df.select("source_id", col("node").alias("a")).dropna()
    bounds_df = nodes_df.groupBy("source_id").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    edges_df = lookup_join(
        nodes_df, bounds_df.filter(col("b") < col("last")), ["source_id"], "inner"
    )
    df = lookup_join(df.drop("source_id"), connected_components(edges_df), ["node"])

    df = df.withColumn("component", coalesce("component", "node"))
    groups_df = df.groupBy("component").agg(
        F.min("doc_key").alias("group_key"),
        count("*").alias("documents"),
        count_if(col("doc_key") == col("head")).alias("installations"),
    )
    joined_df = lookup_join(df, groups_df, ["component"])
    return joined_df.select("doc_key", "group_key", "documents", "installations")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate archived documents, which every export and statistic double-counts."""
    return find_duplicate_documents(
        repartition_small_scan(archive(spark, data_dir).read(), "doc_key")
    )


def site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group archived documents by site, following shared IDs transitively."""
    return group_sites(archive(spark, data_dir).read())
