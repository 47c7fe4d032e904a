"""Spark session defaults tuned for the jobs, and config accessors that work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.ridgeline.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.ridgeline.maxBroadcastBytes"
RETAINED_COMMITS = "spark.ridgeline.retainedCommits"
ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    ALLOW_DUPLICATE_KEYS: "true",
    # Recording a Python call site for every expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("ridgeline").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a single task processes; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which a join side is broadcast instead of shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 2**20)))


def retained_commits(spark: SparkSession) -> int:
    """Return the number of recent commits retained per output directory, including the current one."""
    return max(int(spark.conf.get(RETAINED_COMMITS, "20")), 1)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
