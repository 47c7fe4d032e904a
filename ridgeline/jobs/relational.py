"""Normalise the archive into eight tables that analysts can join without the wide table's fan-out.

Source ids can be duplicated or missing, so surrogate keys are built from array positions:
"17/b1/p2/r3" is the third hole of the second plane on the first building of document 17. These keys
are unique, deterministic and need no shuffle. Edges use a composite key of ring key and position.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    transform,
    when,
)

from ridgeline.functions.lists import concat_all, is_non_empty, members
from ridgeline.functions.values import clean_text
from ridgeline.operators.columns import create_literal_df, alias_columns, union_by_name
from ridgeline.operators.nested import explode_with_position
from ridgeline.plans import entities
from ridgeline.runtime.parallel import run_in_parallel
from ridgeline.runtime.scratch import fresh_folder, staging_folder
from ridgeline.schema import (
    BUILDING_VALUES,
    BUILDINGS,
    DOCUMENT_VALUES,
    OBSTRUCTION_VALUES,
    OBSTRUCTIONS,
    PLANE_VALUES,
    fields_in,
)
from ridgeline.sources.sinks import write_parquet
from ridgeline.sources.tables import DocumentTable, archive


class TableKeys(NamedTuple):
    """The primary and foreign key columns of a table."""

    primary: str
    parent: str | None = None
    parent_table: str | None = None
    """The referenced table. Omitted when each row specifies it in a `parent_table` column."""
    position: str | None = None
    """The integer column that forms the second part of a composite primary key."""


MODEL_KEYS = {
    "installations": TableKeys("installation_id"),
    "documents": TableKeys("doc_key", "installation_id", "installations"),
    "buildings": TableKeys("building_key", "doc_key", "documents"),
    "obstructions": TableKeys("obstruction_key", "doc_key", "documents"),
    "planes": TableKeys("plane_key", "building_key", "buildings"),
    "penetrations": TableKeys("penetration_key", "plane_key", "planes"),
    "rings": TableKeys("ring_key", "parent_key"),
    "edges": TableKeys("ring_key", "ring_key", "rings", position="edge_no"),
}

_RING_FIELDS = (
    "building_outline",
    "building_holes",
    "outline",
    "holes",
    "penetrations.ring",
    "ring",
)


def load_model(table: DocumentTable, output_dir: str) -> DataFrame:
    """Overwrite the eight tables and return their `check_referential_integrity` report."""
    return check_referential_integrity(write_model(table, output_dir))


def write_model(table: DocumentTable, output_dir: str) -> dict[str, DataFrame]:
    """Write the eight tables for supported documents and return a DataFrame that reads each one.

    No field is read twice: rings and edges share one scan, and the other tables use their own.
    """

    def write_table(name: str, df: DataFrame) -> dict[str, DataFrame]:
        return {name: write_parquet(df, output_dir, name)}

    def write_documents_and_installations() -> dict[str, DataFrame]:
        written = write_table("documents", _build_documents(table))
        installations = (
            written["documents"].select("installation_id").dropna().distinct()
        )
        return written | write_table("installations", installations)

    def write_rings_and_edges() -> dict[str, DataFrame]:
        with staging_folder(table.spark) as staging_dir:
            rings = write_parquet(_build_rings(table), staging_dir, "rings")
            return write_table("rings", rings.drop("edges")) | write_table(
                "edges", _build_edges(rings)
            )

    steps = [
        write_rings_and_edges,
        write_documents_and_installations,
        lambda: write_table("buildings", _build_buildings(table, *BUILDING_VALUES)),
        lambda: write_table(
            "obstructions", _build_obstructions(table, *OBSTRUCTION_VALUES)
        ),
        lambda: write_table("planes", _build_planes(table, *PLANE_VALUES)),
        lambda: write_table("penetrations", _build_penetrations(table)),
    ]
    results = run_in_parallel(table.spark, lambda step: step(), steps)
    return {name: df for tables in results for name, df in tables.items()}


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, distinct keys, distinct parents and orphaned rows of each table.

    Primary and foreign keys are aggregated before the join, so parents with many children cause no skew.
    """
    all_keys = union_by_name(_select_keys(tables[name], name) for name in MODEL_KEYS)
    # Pack positions into 64-bit bitmaps so that a ring's edges are shuffled as one row.
    word_index = shiftright("position", 6)
    bit_mask = expr("shiftleft(1L, position % 64)")
    key_counts = all_keys.groupBy("table_name", "key", word_index.alias("word")).agg(
        count("*").alias("row_count"), bit_count(bit_or(bit_mask)).alias("key_count")
    )

    child_counts = (
        all_keys.dropna(subset="parent")
        .groupBy("table_name", "parent_table", "parent")
        .count()
    )
    parent_keys = (
        all_keys.filter(col("table_name") != "edges")
        .groupBy(*alias_columns(parent_table="table_name", parent="key"))
        .agg(count("*").alias("found"))
    )
    parent_counts = (
        child_counts.join(parent_keys.hint("merge"), ["parent_table", "parent"], "left")
        .groupBy("table_name")
        .agg(
            count("found").alias("parent_count"),
            F.sum(when(col("found").isNull(), col("count"))).alias("orphan_count"),
        )
    )
    table_names = create_literal_df(
        all_keys.sparkSession, [[name] for name in MODEL_KEYS], "table_name string"
    )
    metrics = ("row_count", "key_count", "parent_count", "orphan_count")
    return (
        union_by_name([table_names, key_counts, parent_counts])
        .groupBy("table_name")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in metrics))
    )


def relational_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as eight relational tables and return their referential integrity report."""
    return load_model(archive(spark, data_dir), fresh_folder(spark, "model"))


def _select_keys(df: DataFrame, table_name: str) -> DataFrame:
    """Project a table's keys onto the common schema used by the integrity check."""
    keys = MODEL_KEYS[table_name]
    primary_key = col(keys.primary).cast("string")
    key_columns = alias_columns(
        table_name=lit(table_name), key=primary_key, position=keys.position or lit(0)
    )
    if keys.parent is None:
        return df.select(*key_columns)
    parent_table = lit(keys.parent_table) if keys.parent_table else col("parent_table")
    return df.select(
        *key_columns,
        *alias_columns(
            parent_table=parent_table, parent=col(keys.parent).cast("string")
        ),
    )


def _build_child_key(
    parent_key: Column | str, prefix: str, position: Column | str
) -> Column:
    return concat(parent_key, lit(f"/{prefix}"), position)


def _build_documents(table: DocumentTable) -> DataFrame:
    documents = entities.filter_supported_versions(table.read())
    value_columns = map(entities.field, DOCUMENT_VALUES)
    return documents.select(
        "doc_key", *value_columns, entities.created_at(), "received_at"
    )


def _build_buildings(table: DocumentTable, *field_paths: str) -> DataFrame:
    documents = entities.filter_supported_versions(table.read(*field_paths))
    fields = fields_in(field_paths)
    buildings = entities.buildings(documents, "doc_key", "building_no", *fields)
    return buildings.select(
        _build_child_key("doc_key", "b", "building_no").alias("building_key"), "*"
    )


def _build_obstructions(table: DocumentTable, *field_paths: str) -> DataFrame:
    documents = entities.filter_supported_versions(table.read(*field_paths))
    fields = fields_in(field_paths)
    obstructions = entities.obstructions(documents, *entities.OBSTRUCTION_KEY, *fields)
    return obstructions.select(
        _build_child_key("doc_key", "o", "obstruction_no").alias("obstruction_key"), "*"
    )


def _build_planes(table: DocumentTable, *field_paths: str) -> DataFrame:
    documents = entities.filter_supported_versions(table.read(*field_paths))
    fields = fields_in(field_paths)
    parent_key = _build_child_key("doc_key", "b", "building_no")
    return entities.planes(documents, *entities.PLANE_KEY, *fields).select(
        *alias_columns(
            plane_key=_build_child_key(parent_key, "p", "plane_no"),
            building_key=parent_key,
        ),
        "plane_no",
        *fields,
    )


def _build_penetrations(table: DocumentTable) -> DataFrame:
    planes = _build_planes(table, "penetrations.id", "penetrations.obstructionId")
    return explode_with_position(planes, "penetrations", "penetration").select(
        _build_child_key("plane_key", "n", "penetration_no").alias("penetration_key"),
        "plane_key",
        "penetration_no",
        clean_text(col("penetration.id")).alias("penetration_id"),
        clean_text(col("penetration.obstructionId")).alias("obstruction_id"),
    )


def _build_edges(rings: DataFrame) -> DataFrame:
    value_columns = alias_columns(
        edge_id=clean_text(col("edge.id")), x="edge.start.x", y="edge.start.y"
    )
    return explode_with_position(rings, "edges", "edge").select(
        "ring_key", "edge_no", *value_columns
    )


def _build_rings(table: DocumentTable) -> DataFrame:
    """Return each non-empty ring with its `edges`. `ring_no` starts at 1 for holes and is 0 otherwise."""

    def build_ring(
        parent_table: str,
        key: Column,
        kind: str,
        ring: Column,
        hole_index: Column | None,
    ) -> Column:
        direction = (
            lit(None) if hole_index is None else clean_text(ring["windingDirection"])
        )
        return struct(
            *alias_columns(
                parent_table=lit(parent_table), parent_key=key, kind=lit(kind)
            ),
            *alias_columns(
                ring_no=lit(0) if hole_index is None else hole_index + 1,
                edges=ring["edges"],
            ),
            direction.cast("string").alias("winding_direction"),
        )

    def flat_map_children(
        parent_key: Column, prefix: str, children: Column, extract_rings: Callable
    ) -> Column:
        return concat_all(
            transform(
                children,
                lambda child, i: extract_rings(
                    _build_child_key(parent_key, prefix, i + 1), child
                ),
            )
        )

    def make_ring_extractor(parent_table: str, kind: str) -> Callable:
        return lambda key, parent: array(
            build_ring(parent_table, key, kind, parent["ring"], None)
        )

    def extract_polygon_rings(
        parent_table: str, key: Column, polygon: Column
    ) -> Column:
        holes = members(polygon["interiorRings"])
        return concat(
            array(
                build_ring(parent_table, key, "exterior", polygon["exteriorRing"], None)
            ),
            transform(
                holes,
                lambda hole, i: build_ring(parent_table, key, "interior", hole, i),
            ),
        )

    def extract_plane_rings(key: Column, plane: Column) -> Column:
        child_rings = flat_map_children(
            key,
            "n",
            plane["penetrations"],
            make_ring_extractor("penetrations", "penetration"),
        )
        return concat(
            extract_polygon_rings("planes", key, plane["polygon"]), child_rings
        )

    def extract_building_rings(key: Column, building: Column) -> Column:
        child_rings = flat_map_children(
            key, "p", building["mountingPlanes"], extract_plane_rings
        )
        return concat(
            extract_polygon_rings("buildings", key, building["polygon"]), child_rings
        )

    doc_key = col("doc_key")
    all_rings = concat(
        flat_map_children(doc_key, "b", col(BUILDINGS), extract_building_rings),
        flat_map_children(
            doc_key,
            "o",
            col(OBSTRUCTIONS),
            make_ring_extractor("obstructions", "obstruction"),
        ),
    )
    rings = entities.filter_supported_versions(table.read(*_RING_FIELDS)).select(
        inline(all_rings)
    )
    ring_key = _build_child_key("parent_key", "r", "ring_no").alias("ring_key")
    return rings.filter(is_non_empty(col("edges"))).select(ring_key, "*")
