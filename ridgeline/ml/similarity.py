"""Find archived roofs similar to an incoming roof, so that their panel designs can be reused."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, lit, struct, transform, when

from ridgeline.functions.angles import SECTORS, sector_index
from ridgeline.functions.lists import is_non_empty, sum_values
from ridgeline.operators.columns import evaluate_once, alias_columns
from ridgeline.operators.neighbours import nearest_neighbours
from ridgeline.plans.entities import archived, delivered, plane_list


def direction_profiles(documents: DataFrame, key: str) -> DataFrame:
    """Return each document's `id` and a `vector` of its roof area per compass sector.

    Documents are dropped if no plane has both a positive area and an azimuth.
    """

    def to_sector_area(plane: Column) -> Column:
        entry = struct(
            *alias_columns(sector=sector_index(plane["azimuth"]), area=plane["area"])
        )
        return when((plane["area"] > 0) & plane["azimuth"].isNotNull(), entry)

    def sum_sector_area(sector: Column) -> Column:
        return sum_values(
            col("faces"), lambda face: when(face["sector"] == sector, face["area"])
        )

    faces = array_compact(transform(plane_list("area", "azimuth"), to_sector_area))
    faces_df = evaluate_once(documents, faces=faces).filter(is_non_empty(col("faces")))
    vector = transform(lit(list(range(len(SECTORS)))), sum_sector_area)
    return faces_df.select(*alias_columns(id=key, vector=vector))


def find_similar_roofs(
    deliveries: DataFrame, documents: DataFrame, k: int = 5
) -> DataFrame:
    """Return the `k` archived documents nearest to each delivery by direction profile."""
    queries = direction_profiles(deliveries, "delivery_id").distinct()
    neighbours = nearest_neighbours(
        queries, direction_profiles(documents, "doc_key"), k
    )
    return neighbours.select(
        *alias_columns(
            delivery_id="query",
            doc_key="point",
            place="place",
            distance=F.round("distance", 6),
        )
    )


def similar_roofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five archived roofs most similar to each update by area per compass sector."""
    fields = ("area", "azimuth")
    return find_similar_roofs(
        delivered(spark, data_dir, *fields), archived(spark, data_dir, *fields)
    )
