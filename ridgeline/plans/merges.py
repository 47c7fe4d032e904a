"""Attach edges to planes and obstructions by id, with left join semantics.

Unlike in the wide tables, items that share an id get their combined edges, and items with a null id
get none. Ids only match within a document, and each document is one row, so the merge runs within
the row without a shuffle. For tables that are already flattened, use `joins.natural_left_join`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    inline,
    transform,
    when,
)

from ridgeline.functions.lists import concat_all, group_by_field, is_non_empty
from ridgeline.operators.columns import alias_columns
from ridgeline.operators.skew import repartition_small_scan
from ridgeline.plans.entities import (
    OBSTRUCTION_KEY,
    PLANE_KEY,
    PLANE_LISTS,
    archived,
    obstruction_list,
    plane_list,
)
from ridgeline.plans.tables import edge_columns
from ridgeline.plans.wide import pair_edges, ring_entries
from ridgeline.schema import fields_in

# Edge accessors for the arrays whose elements contain nested edges.
_EDGE_ACCESSORS = {
    "holes": lambda hole: hole["edges"],
    "penetrations": lambda penetration: penetration["ring"]["edges"],
}


def merge_edges_by_id(
    documents: DataFrame, items: Column, id_field: str, array_fields: Sequence[str]
) -> DataFrame:
    """Return one row per item, with `array_fields` concatenated across all items sharing its id.

    The arrays are merged once per id and rings without edges are dropped, so the cost is
    proportional to the number of output rows.
    """
    groups = documents.select(
        "doc_key", explode(group_by_field(items, id_field)).alias("_namesakes")
    )
    group_items = col("_namesakes")

    def merge_arrays(name: str) -> Column:
        combined = concat_all(group_items[name])
        if name in _EDGE_ACCESSORS:
            combined = F.filter(
                combined, lambda ring: is_non_empty(_EDGE_ACCESSORS[name](ring))
            )
        return when(group_items[0][id_field].isNotNull(), combined).alias(name)

    items_without_edges = transform(
        group_items, lambda item: item.dropFields(*array_fields)
    )
    merged = groups.select(
        "doc_key", *map(merge_arrays, array_fields), items_without_edges.alias("_bare")
    )
    return merged.select("doc_key", *array_fields, inline("_bare"))


def join_plane_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each plane to its outline and hole edges by plane id."""
    rows = _merge_plane_edges(spark, data_dir, "outline", "holes")
    entries = ring_entries(col("outline"), col("holes"))
    return rows.withColumn("ring", explode_outer(entries)).select(
        *PLANE_KEY,
        "plane_id",
        *edge_columns("ring.exterior", "exterior"),
        *edge_columns("ring.interior", "interior"),
        "ring.winding_direction",
    )


def join_plane_penetrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each plane to every (ring edge, penetration edge) pair for its plane id."""
    parts = ("outline.id", "holes.windingDirection", "holes.edges.id", "penetrations")
    rows = _merge_plane_edges(spark, data_dir, *parts)
    return pair_edges(rows, *map(col, PLANE_LISTS)).select(
        *PLANE_KEY,
        "plane_id",
        *alias_columns(
            ring_kind="ring.kind",
            ring_edge_id=coalesce("ring.exterior.id", "ring.interior.id"),
            penetration_id="pierced.penetration_id",
            obstruction_id="pierced.obstruction_id",
            penetration_x="pierced.edge.start.x",
            penetration_y="pierced.edge.start.y",
        ),
    )


def join_obstruction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each obstruction to its ring edges by obstruction id."""
    attributes = ("obstruction_id", "shape", "feature")
    documents = archived(spark, data_dir, *attributes, "ring")
    rows = merge_edges_by_id(
        documents, obstruction_list(*attributes, "ring"), "obstruction_id", ["ring"]
    )
    rows = rows.withColumn("edge", explode_outer("ring"))
    return rows.select(*OBSTRUCTION_KEY, *attributes, *edge_columns("edge"))


def _merge_plane_edges(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    array_fields = fields_in(parts)
    documents = repartition_small_scan(
        archived(spark, data_dir, "plane_id", *parts), "doc_key"
    )
    return merge_edges_by_id(
        documents, plane_list("plane_id", *array_fields), "plane_id", array_fields
    )
