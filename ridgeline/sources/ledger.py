"""Detect new files without comparing the full listing against the full processing history.

A listing is bucketed by landing minute, and each bucket is aggregated into a digest. The ledger
stores the digests of the last fully processed listing. A bucket with an unchanged digest contains
the same file names, so only files in changed buckets need an exact check against the processed
files table. New files land in recent minutes, which leaves most buckets unchanged.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, lit, xxhash64

from ridgeline.operators.joins import semi_join_on_key
from ridgeline.sources.store import Batch, TableStore

PROCESSED = "processed"
SETTLED = "settled"

Digests = dict[int, str]

_NUM_BUCKETS = 2**14
_BUCKET_EXPR = f"coalesce(pmod(unix_seconds(landed_at) div 60, {_NUM_BUCKETS}), 0)"


class Ledger:
    """Ingestion state of an output folder, stored in the `PROCESSED` and `SETTLED` tables."""

    def __init__(self, store: TableStore):
        self._store = store
        self._settled: Digests | None = None

    def compare(self, listing_df: DataFrame) -> tuple[Digests, DataFrame | None]:
        """Return the listing's bucket digests and its unprocessed files.

        If no bucket has changed, return None for the files without reading `PROCESSED`. Otherwise
        that table is scanned once, and shuffled only if there are too many candidate file names to
        broadcast.
        """
        digests = _compute_bucket_digests(listing_df)
        if not self._store.has(PROCESSED):
            return digests, listing_df
        if self._settled is None:
            stored_rows = (
                self._store.read(SETTLED).collect() if self._store.has(SETTLED) else []
            )
            self._settled = dict(stored_rows)
        changed = [bucket for bucket, _ in digests.items() - self._settled.items()]
        if not changed:
            return digests, None
        candidates_df = listing_df.filter(
            f"{_BUCKET_EXPR} IN ({', '.join(map(str, sorted(changed)))})"
        )
        processed_df = semi_join_on_key(
            self._store.read(PROCESSED).select("file_name"), candidates_df, "file_name"
        )
        return digests, candidates_df.join(
            processed_df.hint("merge"), "file_name", "left_anti"
        )

    def write(self, digests: Digests, batch: Batch) -> None:
        """Write a listing's digests as part of the batch that processes its last files."""
        table = pa.table({"bucket": list(digests), "digest": list(digests.values())})
        batch.replace(SETTLED, self._store.spark.createDataFrame(table).coalesce(1))

    def settle(self, digests: Digests) -> None:
        """Mark a listing as fully processed, in memory only."""
        self._settled = digests


def _compute_bucket_digests(listing_df: DataFrame) -> Digests:
    """Compute each bucket's digest: a file count and two independent sums of 64-bit name hashes."""
    sums = (
        F.sum(xxhash64(lit(seed), "file_name").cast("decimal(28)")) for seed in range(2)
    )
    digest = concat_ws(" ", count("*"), *sums)
    return dict(listing_df.groupBy(expr(_BUCKET_EXPR)).agg(digest).collect())
