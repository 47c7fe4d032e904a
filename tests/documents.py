"""Builders for small site documents and their source tables. All data is synthetic."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ridgeline.schema import DOCUMENT_SCHEMA
from ridgeline.sources.tables import FILES_SCHEMA

NOON = datetime(2024, 11, 5, 12, tzinfo=timezone.utc)

Corner = tuple[float, float]


def ring(*vertices: Corner) -> dict:
    """Build a ring with one edge starting at each vertex."""
    start_points = ({"x": float(x), "y": float(y)} for x, y in vertices)
    return {
        "edges": [
            {"id": f"e{n}", "start": start} for n, start in enumerate(start_points, 1)
        ]
    }


def make_square_ring(x: float = 0, y: float = 0, size: float = 10) -> dict:
    """Build a counterclockwise square ring with its south-west corner at (x, y)."""
    return ring((x, y), (x + size, y), (x + size, y + size), (x, y + size))


def polygon(exterior_ring: dict | None = None, *holes: dict) -> dict:
    """Build a polygon, defaulting to a square without holes."""
    return {
        "exteriorRing": exterior_ring or make_square_ring(),
        "interiorRings": list(holes),
    }


def plane(plane_id: str | None = "p1", **fields: object) -> dict:
    """Build a square mounting plane with recommended angles. `fields` overrides the defaults."""
    defaults = {
        "area": "100",
        "pitchAngle": "35",
        "azimuthAngle": "180",
        "polygon": polygon(),
    }
    return {
        "id": plane_id,
        "roofMaterialType": "Shingle",
        **defaults,
        "penetrations": [],
        **fields,
    }


def building(*planes: dict | None, **fields: object) -> dict:
    """Build a primary building with the given mounting planes."""
    defaults = {"isPrimaryBuilding": True, "totalRoofArea": "150", "polygon": polygon()}
    return {**defaults, "mountingPlanes": list(planes), **fields}


def document(
    *buildings: dict | None, obstructions: Sequence = (), **fields: object
) -> dict:
    """Build a valid document, defaulting to one building with one plane."""
    site = {
        "buildings": list(buildings or [building(plane())]),
        "obstructions": list(obstructions),
    }
    header = {"id": "d1", "installationId": "i1", "dateCreated": "2024-01-01T00:00:00Z"}
    return {**header, "version": "v2", "siteModel": site, **fields}


def make_example_document() -> dict:
    """Build a document with two obstructions and two planes, one with a hole and a penetration."""
    hole = {"windingDirection": "Clockwise", **ring((1, 1), (1, 2), (2, 1))}
    penetration = {"id": "pen1", "obstructionId": "o1", "ring": ring((5, 5), (6, 6))}
    large_plane = plane(
        "p1",
        pitchAngle="20",
        azimuthAngle="300",
        polygon=polygon(make_square_ring(), hole),
        penetrations=[penetration],
    )
    triangle = polygon(ring((10, 0), (20, 0), (10, 10)))
    small_plane = plane(
        "p2", area="50", pitchAngle="37.5", azimuthAngle="45", polygon=triangle
    )
    obstructions = [
        {
            "id": "o1",
            "shapeType": "Ring",
            "featureName": "Rectangle",
            "radius": "0",
            "ring": make_square_ring(),
        },
        {
            "id": "o2",
            "shapeType": "Circle",
            "featureName": "Flue",
            "radius": "12",
            "ring": ring(),
        },
    ]
    return document(
        building(large_plane, small_plane),
        obstructions=obstructions,
        externalSiteModelSourceId="None",
    )


def make_files_table(
    contents: Mapping[str, dict | str], landed_at: Mapping[str, datetime] | None = None
) -> pa.Table:
    """Build a files table from a mapping of file name to document or raw text."""
    rows = [
        {
            "file_name": name,
            "landed_at": (landed_at or {}).get(name, NOON),
            "content": content if isinstance(content, str) else json.dumps(content),
        }
        for name, content in contents.items()
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(FILES_SCHEMA))


def make_files_df(spark: SparkSession, *contents: dict | str) -> DataFrame:
    """Build a DataFrame of files named "0", "1", ... from documents or raw texts."""
    return spark.createDataFrame(
        make_files_table({str(n): text for n, text in enumerate(contents)})
    )


def make_archive_table(documents: Sequence[dict]) -> pa.Table:
    """Build an archive table with lowercase field names. `doc_key` defaults to 1, 2, ..."""
    return _stored(documents, "doc_key", newer_planes=False)


def make_feed_table(documents: Sequence[dict]) -> pa.Table:
    """Build a feed table with the newer plane schema. `delivery_id` defaults to 1, 2, ..."""
    return _stored(documents, "delivery_id", newer_planes=True)


def write_tables(
    data_dir: Path,
    archive: Sequence[dict] = (),
    feed: Sequence[dict] = (),
    files: pa.Table | None = None,
) -> str:
    """Write all source tables to `data_dir` as Parquet and return its path."""
    data_dir.mkdir(exist_ok=True)
    pq.write_table(make_archive_table(archive), data_dir / "roof_models.parquet")
    pq.write_table(make_feed_table(feed), data_dir / "roof_updates.parquet")
    for name in ("roof_files", "partner_files"):
        pq.write_table(
            make_files_table({}) if files is None else files,
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _stored(documents: Sequence[dict], key_col: str, newer_planes: bool) -> pa.Table:
    doc_type = _to_storage_type(
        pa.struct(to_arrow_schema(DOCUMENT_SCHEMA)), newer_planes
    )
    schema = pa.schema(
        [(key_col, pa.int64()), ("received_at", pa.timestamp("us", "UTC")), *doc_type]
    )
    rows = [
        {key_col: n, "received_at": NOON, **_lowercase_keys(doc)}
        for n, doc in enumerate(documents, 1)
    ]
    return pa.Table.from_pylist(rows, schema)


def _to_storage_type(data_type: pa.DataType, newer_planes: bool) -> pa.DataType:
    if pa.types.is_list(data_type):
        return pa.list_(_to_storage_type(data_type.value_type, newer_planes))
    if not pa.types.is_struct(data_type):
        return data_type
    fields = {
        field.name.lower(): _to_storage_type(field.type, newer_planes)
        for field in data_type
    }
    if newer_planes and fields.pop("coordinatesystem", None):
        fields = {"solaraccess": pa.string(), **dict(reversed(fields.items()))}
    return pa.struct(fields)


def _lowercase_keys(value: object) -> object:
    if isinstance(value, dict):
        return {key.lower(): _lowercase_keys(child) for key, child in value.items()}
    return (
        [_lowercase_keys(item) for item in value] if isinstance(value, list) else value
    )
