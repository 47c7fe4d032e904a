"""Track document changes with revision histories, point-in-time lookups and update diffs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    explode,
    get,
    lit,
    map_from_entries,
    map_zip_with,
    sort_array,
    struct,
    transform,
    when,
)

from ridgeline.functions.lists import bind_once
from ridgeline.operators.columns import alias_columns
from ridgeline.operators.joins import lookup_join
from ridgeline.operators.ordered import OrderedGroups, as_of_join, last_per_key
from ridgeline.plans.entities import (
    archived,
    created_at,
    delivered,
    field,
    plane_count,
    plane_list,
)
from ridgeline.runtime.scratch import checkpoint

_COMPARED_FIELDS = ("material", "area", "pitch", "azimuth")


def build_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per installation, each revision valid until the next is saved.

    Ties on `created_at` are resolved by keeping the most recently archived document.
    """
    metadata = _select_revision_metadata(documents, "doc_key").dropna()
    revisions = last_per_key(metadata, ["installation_id", "created_at"], ["doc_key"])
    ordered_groups = OrderedGroups(
        ["installation_id"],
        ["created_at"],
        running_sum={"revision_no": "one"},
        previous={"planes_before": "planes"},
        following={"valid_to": "created_at"},
    )
    return ordered_groups.apply(checkpoint(revisions).withColumn("one", lit(1))).select(
        "installation_id",
        col("revision_no").cast("int"),
        "doc_key",
        col("created_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        "planes",
        (col("planes") - col("planes_before")).alias("plane_change"),
    )


def find_prior_models(deliveries: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each delivery to its installation's current document as of the delivery's save time."""
    updates = _select_revision_metadata(deliveries, "delivery_id").distinct()
    revisions = _select_revision_metadata(documents, "doc_key").dropna()
    snapshots = revisions.withColumn("prior", struct("doc_key", "created_at", "planes"))
    return as_of_join(
        updates, snapshots, "installation_id", "created_at", "prior"
    ).select(
        "delivery_id",
        "installation_id",
        "created_at",
        *alias_columns(
            prior_doc_key="prior.doc_key",
            prior_created_at="prior.created_at",
            plane_change=col("planes") - col("prior.planes"),
        ),
    )


def diff_revisions(deliveries: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the planes each delivery adds, removes or changes from its latest archived revision.

    The join is at document level. Planes are compared within the row as maps of plane id to values.
    """
    document_id = field("document_id")
    updates = deliveries.select(
        "delivery_id", document_id, _planes_by_id().alias("new")
    )
    updates = updates.dropna(subset="document_id").dropDuplicates(["delivery_id"])
    revisions = documents.select(
        document_id, created_at(), "doc_key", _planes_by_id().alias("old")
    )
    updated_ids = deliveries.select(document_id).dropna().distinct()
    matched_revisions = lookup_join(revisions, updated_ids, ["document_id"], "inner")
    latest = last_per_key(matched_revisions, ["document_id"], ["created_at", "doc_key"])

    plane_pairs = map_zip_with(
        map_from_entries("old"),
        map_from_entries("new"),
        lambda _, before, after: struct(before.alias("old"), after.alias("new")),
    )
    rows = lookup_join(updates, latest, ["document_id"], "inner").select(
        "delivery_id", explode(plane_pairs).alias("plane_id", "plane"), "doc_key"
    )
    old, new = col("plane.old"), col("plane.new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return rows.filter(~old.eqNullSafe(new)).select(
        "delivery_id",
        "plane_id",
        "doc_key",
        change_type.alias("change_type"),
        *(
            col(f"plane.{side}.{name}").alias(f"{side}_{name}")
            for name in _COMPARED_FIELDS
            for side in ("old", "new")
        ),
    )


def prior_model_for_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived document that was current when each update was saved."""
    return find_prior_models(
        delivered(spark, data_dir, "plane_id"), archived(spark, data_dir, "plane_id")
    )


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planes that each update adds, removes or changes relative to the archive."""
    parts = ("plane_id", *_COMPARED_FIELDS)
    return diff_revisions(
        delivered(spark, data_dir, *parts), archived(spark, data_dir, *parts)
    )


def _select_revision_metadata(documents: DataFrame, key: str) -> DataFrame:
    return documents.select(key, field("installation_id"), created_at(), plane_count())


def _planes_by_id() -> Column:
    """Build map entries from plane id to the compared values, keeping the first plane per id."""

    def build_entry(plane: Column, position: Column) -> Column:
        values = struct(*(plane[name].alias(name) for name in _COMPARED_FIELDS))
        entry = struct(
            *alias_columns(id=plane["plane_id"], position=position, values=values)
        )
        return when(plane["plane_id"].isNotNull(), entry)

    def deduplicate_by_id(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry["id"].eqNullSafe(get(sorted_entries, i - 1)["id"]),
        )

    entries = array_compact(
        transform(plane_list("plane_id", *_COMPARED_FIELDS), build_entry)
    )
    unique_entries = bind_once(sort_array(entries), deduplicate_by_id)
    return transform(unique_entries, lambda entry: entry.dropFields("position"))
