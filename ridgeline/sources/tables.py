"""Readers for the source tables in a data folder: input files, the archive and the update feed."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType, TimestampType

from ridgeline.operators.skew import repartition_small_scan
from ridgeline.schema import DOCUMENT_SCHEMA, prune_to_parts, merge_types, struct_of

FILES_SCHEMA = struct_of(
    file_name=StringType(), landed_at=TimestampType(), content=StringType()
)

# Cap the micro-batch size so that an interruption during a large backlog loses little work.
_BYTES_PER_BATCH = 256 * 2**30


@dataclass(frozen=True)
class DocumentTable:
    """A Parquet table with one parsed document per row.

    Spark cannot prune columns through two levels of arrays, and edges make up most of a document.
    Callers therefore specify the parts of the site model they need (see `schema.FIELDS`), and the
    scan uses a schema pruned to those parts. If no parts are given, full documents are read.
    """

    spark: SparkSession
    path: str
    known_schema: StructType | None = None
    """An optional explicit schema, which avoids opening a file to infer it."""

    @cached_property
    def schema(self) -> StructType:
        """The stored schema, with field names as in the JSON, plus any missing document fields."""
        return self.known_schema or merge_types(
            DOCUMENT_SCHEMA, self.spark.read.parquet(self.path).schema
        )

    def read(self, *parts: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self.spark.read.schema(self._schema_of(parts)).parquet(self.path)

    def stream(self, *parts: str) -> DataFrame:
        """Read the table as a stream that picks up newly added files."""
        return _stream_parquet(self.spark, self.path, self._schema_of(parts))

    def _schema_of(self, parts: tuple[str, ...]) -> StructType:
        return prune_to_parts(self.schema, parts) if parts else self.schema


def archive(spark: SparkSession, data_dir: str) -> DocumentTable:
    """Return the table of historical documents, with one row per `doc_key`."""
    return DocumentTable(spark, f"{data_dir}/roof_models.parquet")


def feed(spark: SparkSession, data_dir: str) -> DocumentTable:
    """Return the table of newly saved documents. Redeliveries share the same `delivery_id`."""
    return DocumentTable(spark, f"{data_dir}/roof_updates.parquet")


def read_input_files(
    spark: SparkSession, data_dir: str, name: str = "roof_files"
) -> DataFrame:
    """Read a table of input files, with each file's name, arrival time and text content."""
    return repartition_small_scan(
        spark.read.schema(FILES_SCHEMA).parquet(f"{data_dir}/{name}.parquet"),
        "file_name",
    )


def stream_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input files as a stream; see `read_input_files`."""
    return _stream_parquet(spark, f"{data_dir}/roof_files.parquet", FILES_SCHEMA)


def _stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    parent, separator, name = path.rstrip("/").rpartition("/")
    # With the default `maxFileAge`, Spark would ignore files over a week older than the newest.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=_BYTES_PER_BATCH
    )
    return reader.schema(schema).parquet(f"{parent}{separator}{{{name}}}")
