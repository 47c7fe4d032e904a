"""Current-state tables by document id, loaded from the archive and updated from the feed.

The current version is the most recently saved one, with unparseable dates treated as oldest. Ties
prefer the feed over the archive, then the higher key. A delivery only changes a table if it is
newer than the stored version, so updates are idempotent and may be applied late or out of order.
An update writes only the documents it changes.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    greatest,
    inline,
    inline_outer,
    lit,
    log10,
    struct,
    when,
)

from ridgeline.functions.values import is_supported
from ridgeline.operators.columns import alias_columns, union_by_name
from ridgeline.operators.ordered import last_per_key
from ridgeline.plans.entities import (
    created_at,
    field,
    plane_count,
    plane_list,
    raw_field,
    filter_supported_versions,
)
from ridgeline.runtime.scratch import checkpoint, fresh_folder
from ridgeline.sources.store import TableStore
from ridgeline.sources.tables import DocumentTable, archive, feed

_ID_COLUMN = "document_id"
_RECENCY_COLUMNS = ("created_at", "from_feed", "row_key")


def get_newer_records(
    store: TableStore,
    table: str,
    candidates: DataFrame,
    key: str,
    order_by: Sequence[str],
    *stored_columns: str,
) -> DataFrame:
    """Return the latest candidate per key by `order_by`, unless the stored row is as new or newer.

    The stored values of `stored_columns` are included as `stored_<name>`, or null for a new key.
    """
    latest = last_per_key(candidates, [key], order_by)
    stored = store.lookup(table, candidates).select(
        key,
        struct(*order_by).alias("_stored"),
        *(col(name).alias(f"stored_{name}") for name in stored_columns),
    )
    joined = latest.join(stored.distinct().hint("merge"), key, "left")
    is_newer = col("_stored").isNull() | (struct(*order_by) > col("_stored"))
    return joined.filter(is_newer).drop("_stored")


class CurrentTable(ABC):
    """Base class for current-state tables stored in an output folder."""

    TABLE: str
    PARTS: tuple[str, ...] = ()
    """Document fields required by the table; empty means the full document."""

    batches_until_compaction = 30

    def __init__(self, spark: SparkSession, output_dir: str):
        self.store = TableStore(spark, output_dir)

    @abstractmethod
    def load(self, documents: DataFrame) -> None:
        """Overwrite the table with a full load of the archive's rows."""

    @abstractmethod
    def apply(self, deliveries: DataFrame) -> None:
        """Merge deliveries that are newer than the stored versions, in one commit."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of its last commit."""

    def refresh(self, archive_table: DocumentTable, feed_table: DocumentTable) -> None:
        """Apply a feed table, first loading the archive if the target table does not exist."""
        if not self.store.has(self.TABLE):
            self.load(archive_table.read(*self.PARTS))
        self.apply(feed_table.read(*self.PARTS))
        self.store.compact(from_batches=self.batches_until_compaction)


class CurrentDocuments(CurrentTable):
    """The latest full document per id, with the plane fields of both the archive and the feed."""

    TABLE, SET_ASIDE = "current_documents", "set_aside"

    def load(self, documents: DataFrame) -> None:
        latest = last_per_key(
            _select_valid_versions(documents, "doc_key"), [_ID_COLUMN], _RECENCY_COLUMNS
        )
        initial_rows = latest.select("*", plane_count(), lit("kept").alias("action"))
        with self.store.batch() as batch:
            batch.replace(self.TABLE, initial_rows, _ID_COLUMN)
            batch.replace(
                self.SET_ASIDE, _select_rejected_rows(documents, "doc_key"), "origin"
            )

    def apply(self, deliveries: DataFrame) -> None:
        """Upsert new and revised documents from the feed."""
        versions = _select_valid_versions(deliveries, "delivery_id")
        newer_records = get_newer_records(
            self.store, self.TABLE, versions, _ID_COLUMN, _RECENCY_COLUMNS, "action"
        )
        was_archived = col("stored_action") != "inserted"
        action = when(was_archived, "updated").otherwise("inserted")
        upserts = newer_records.select("*", plane_count(), action.alias("action")).drop(
            "stored_action"
        )
        rejected_rows = _select_rejected_rows(deliveries, "delivery_id").dropDuplicates(
            ["origin"]
        )
        with self.store.batch() as batch:
            batch.upsert(self.TABLE, upserts, _ID_COLUMN)
            batch.upsert(self.SET_ASIDE, rejected_rows, "origin")

    def read(self) -> DataFrame:
        """Return the current documents with their `planes` count and the feed's merge `action`."""
        return self.store.read(self.TABLE)

    def set_aside(self) -> DataFrame:
        """Return the full, deduplicated input rows with an unsupported version or missing id."""
        return self.store.read(self.SET_ASIDE)


class CurrentPlanes(CurrentTable):
    """One row per plane of each current document."""

    TABLE = "current_planes"
    PARTS = ("plane_id", "material", "area", "pitch", "azimuth")

    def load(self, documents: DataFrame) -> None:
        latest = last_per_key(
            _select_plane_lists(documents, "doc_key", self.PARTS),
            [_ID_COLUMN],
            _RECENCY_COLUMNS,
        )
        with self.store.batch() as batch:
            batch.replace(self.TABLE, self._rows(latest), _ID_COLUMN)

    def apply(self, deliveries: DataFrame) -> None:
        """Replace all planes of each revised document and insert the planes of new documents."""
        versions = _select_plane_lists(deliveries, "delivery_id", self.PARTS)
        newer_records = get_newer_records(
            self.store, self.TABLE, versions, _ID_COLUMN, _RECENCY_COLUMNS
        )
        with self.store.batch() as batch:
            batch.upsert(self.TABLE, self._rows(newer_records), _ID_COLUMN)

    def read(self) -> DataFrame:
        """Return the current planes."""
        rows = self.store.read(self.TABLE).filter(col("plane_no").isNotNull())
        return rows.select(
            _ID_COLUMN, "building_no", "plane_no", "row_key", *self.PARTS
        )

    @staticmethod
    def _rows(documents: DataFrame) -> DataFrame:
        # A document without planes emits one tombstone row, which supersedes its previous planes.
        return documents.select(_ID_COLUMN, *_RECENCY_COLUMNS, inline_outer("planes"))


class MaterialTotals(CurrentTable):
    """Plane count and total area per material across the current documents.

    Each document's contribution is also stored, so it can be retracted when a revision arrives.
    """

    TABLE, CONTRIBUTIONS = "material_totals", "material_contributions"
    PARTS = ("material", "area")

    def load(self, documents: DataFrame) -> None:
        latest = last_per_key(
            _select_plane_lists(documents, "doc_key", self.PARTS),
            [_ID_COLUMN],
            _RECENCY_COLUMNS,
        )
        with self.store.batch() as batch:
            contributions = batch.replace(self.CONTRIBUTIONS, latest, _ID_COLUMN)
            batch.replace(
                self.TABLE, self._summed([self._entries(contributions, "planes")])
            )

    def apply(self, deliveries: DataFrame) -> None:
        """Update the totals by the delta between each changed document and its stored version."""
        versions = _select_plane_lists(deliveries, "delivery_id", self.PARTS)
        newer_records = checkpoint(
            get_newer_records(
                self.store,
                self.CONTRIBUTIONS,
                versions,
                _ID_COLUMN,
                _RECENCY_COLUMNS,
                "planes",
            )
        )
        retractions = self._entries(newer_records, "stored_planes").withColumns(
            {"planes": -col("planes"), "digits": -col("digits")}
        )
        entries = [
            self.store.read(self.TABLE),
            self._entries(newer_records, "planes"),
            retractions,
        ]
        with self.store.batch() as batch:
            batch.upsert(
                self.CONTRIBUTIONS, newer_records.drop("stored_planes"), _ID_COLUMN
            )
            batch.replace(self.TABLE, self._summed(entries))

    def read(self) -> DataFrame:
        """Return the `planes` count and total `area` per material."""
        area = F.sum(col("digits").cast("double") * F.pow(10.0, "magnitude"))
        grouped = self.store.read(self.TABLE).groupBy("material")
        return grouped.agg(F.sum("planes").alias("planes"), area.alias("area"))

    @staticmethod
    def _entries(documents: DataFrame, planes_column: str) -> DataFrame:
        """Return one entry per plane, encoding its area as decimal `digits` * 10 ** `magnitude`.

        Floating-point sums would drift as areas are added and retracted, and one extreme outlier
        would destroy the precision of all other values. Decimal sums per magnitude cancel exactly.
        """
        area = coalesce("area", lit(0.0))
        magnitude = floor(log10(greatest(F.abs(area), lit(1e-300))) / 6) * 6
        rows = documents.select(inline(planes_column)).dropna(subset="material")
        significand = (area / F.pow(10.0, magnitude)).cast("decimal(38, 16)")
        return rows.select(
            "material",
            *alias_columns(magnitude=magnitude, planes=lit(1), digits=significand),
        )

    @staticmethod
    def _summed(entries: Sequence[DataFrame]) -> DataFrame:
        sums = alias_columns(planes=F.sum("planes"), digits=F.sum("digits"))
        return (
            union_by_name(entries)
            .groupBy("material", "magnitude")
            .agg(*sums)
            .filter(col("planes") > 0)
        )


def upsert_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed with the archive and return the current document for each id."""
    current = CurrentDocuments(spark, fresh_folder(spark, "current"))
    current.refresh(archive(spark, data_dir), feed(spark, data_dir))
    installation_id = raw_field("installation_id").alias("installation_id")
    return current.read().select(
        _ID_COLUMN, "action", "row_key", installation_id, "created_at", "planes"
    )


def refresh_plane_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's current planes, apply the feed to them, and return the table."""
    current = CurrentPlanes(spark, fresh_folder(spark, "current"))
    current.refresh(archive(spark, data_dir), feed(spark, data_dir))
    return current.read()


def refresh_material_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's stored totals before and after applying the feed."""
    totals = MaterialTotals(spark, fresh_folder(spark, "current"))
    totals.load(archive(spark, data_dir).read(*totals.PARTS))
    before = totals.read().toDF("material", "planes_before", "area_before")
    totals.apply(feed(spark, data_dir).read(*totals.PARTS))
    after = totals.read().toDF("material", "planes_after", "area_after")
    comparison = before.join(after, "material", "full").fillna(0)
    return comparison.select(
        "material", "planes_before", "planes_after", "area_before", "area_after"
    )


def _select_valid_versions(documents: DataFrame, source_key: str) -> DataFrame:
    """Return rows with a supported version and a non-null id, adding the recency columns.

    `source_key` is the archive's `doc_key` or the feed's `delivery_id`, and identifies the source.
    """
    source_columns = alias_columns(
        from_feed=lit(source_key == "delivery_id"), row_key=source_key
    )
    rows = (
        filter_supported_versions(documents)
        .select(field(_ID_COLUMN), created_at(), *source_columns, "*")
        .drop(source_key)
    )
    return rows.filter(col(_ID_COLUMN).isNotNull())


def _select_plane_lists(
    documents: DataFrame, source_key: str, fields: Sequence[str]
) -> DataFrame:
    return _select_valid_versions(documents, source_key).select(
        _ID_COLUMN, *_RECENCY_COLUMNS, plane_list(*fields).alias("planes")
    )


def _select_rejected_rows(documents: DataFrame, source_key: str) -> DataFrame:
    """Return rows excluded by `_select_valid_versions`, with `reason` and source key (`origin`)."""
    reason = when(~is_supported(col("version")), "unsupported_version").when(
        field(_ID_COLUMN).isNull(), "missing_id"
    )
    origin = concat(lit(f"{source_key}="), source_key)
    rows = documents.select(*alias_columns(origin=origin, reason=reason), "*").drop(
        source_key
    )
    return rows.filter(col("reason").isNotNull())
