"""Single-pass compaction of many small JSON files into one typed, nested table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ridgeline.functions.lists import concat_all, sum_counts, length
from ridgeline.plans.entities import raw_field, raw_penetrations, raw_planes
from ridgeline.runtime.scratch import fresh_folder
from ridgeline.schema import BUILDINGS, DOCUMENT_VALUES, OBSTRUCTIONS
from ridgeline.sources.folder import read_folder
from ridgeline.sources.parsing import MALFORMED, parse_documents
from ridgeline.sources.sinks import write_parquet
from ridgeline.sources.tables import read_input_files


def compact_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Compact all files in a directory; see `compact_files`."""
    return compact_files(read_folder(spark, input_dir), output_dir)


def compact_files(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the files to Parquet in one pass and return the stored documents.

    Every JSON object, regardless of version, goes to the `files/kind=document` partition. All other
    files are quarantined with their raw text in `files/kind=malformed`.
    """
    is_malformed = col("reason") == MALFORMED
    parsed_df = parse_documents(files_df).withColumns(
        {
            "content": when(is_malformed, col("content")),
            "kind": when(is_malformed, "malformed").otherwise("document"),
        }
    )
    compacted_df = write_parquet(
        parsed_df.drop("reason", "detail"), output_dir, "files", partition_by="kind"
    )
    return compacted_df.filter(col("kind") == "document").drop("kind", "content")


def count_members(documents_df: DataFrame) -> DataFrame:
    """Return each document's raw fields with counts of its nested entities and edges."""

    def count_ring_edges(rings: Column) -> Column:
        return sum_counts(rings["edges"], length)

    def count_polygon_edges(entities: Column) -> Column:
        polygons = entities["polygon"]
        holes = concat_all(polygons["interiorRings"])
        return count_ring_edges(polygons["exteriorRing"]) + count_ring_edges(holes)

    entity_arrays = {
        "buildings": col(BUILDINGS),
        "planes": raw_planes(),
        "penetrations": raw_penetrations(),
        "obstructions": col(OBSTRUCTIONS),
    }
    edge_count = (
        count_polygon_edges(entity_arrays["buildings"])
        + count_polygon_edges(entity_arrays["planes"])
        + count_ring_edges(entity_arrays["penetrations"]["ring"])
        + count_ring_edges(entity_arrays["obstructions"]["ring"])
    )
    return documents_df.select(
        "file_name",
        *(raw_field(name).alias(name) for name in DOCUMENT_VALUES),
        *(
            length(items).cast("long").alias(name)
            for name, items in entity_arrays.items()
        ),
        edge_count.alias("edges"),
    )


def compact_json_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed files into one nested table and summarise each stored document."""
    compacted_df = compact_files(
        read_input_files(spark, data_dir), fresh_folder(spark, "compact")
    )
    return count_members(compacted_df)
