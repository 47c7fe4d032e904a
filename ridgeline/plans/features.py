"""Feature engineering on a site's nested entities, computed within each document's row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, exists, struct, transform, try_divide

from ridgeline.functions.angles import RECOMMENDED_RANGES
from ridgeline.functions.lists import ElementFunction, length, sum_values, value_counts
from ridgeline.functions.values import holds, number, positive
from ridgeline.operators.columns import alias_columns
from ridgeline.plans.entities import (
    OBSTRUCTION_KEY,
    archived,
    obstructions,
    plane_list,
    raw_penetrations,
)
from ridgeline.schema import BUILDINGS, OBSTRUCTIONS

SITE_FEATURE_PARTS = ("material", "area", "pitch", "penetrations.id", "radius")


def has_real_obstruction() -> Column:
    """Return whether any obstruction in the document has a positive radius."""
    return holds(exists(f"{OBSTRUCTIONS}.radius", lambda radius: number(radius) > 0))


def flag_obstructions(documents_df: DataFrame) -> DataFrame:
    """Flag whether each obstruction has a positive radius, and whether any on its site does."""
    flagged_df = documents_df.withColumn("site_has_obstruction", has_real_obstruction())
    df = obstructions(flagged_df, *OBSTRUCTION_KEY, "radius", "site_has_obstruction")
    has_positive_radius = (col("radius") > 0).alias("has_obstruction")
    return df.select(
        *OBSTRUCTION_KEY, "radius", has_positive_radius, "site_has_obstruction"
    )


def build_site_features(documents_df: DataFrame) -> DataFrame:
    """Compute entity counts, area, mean pitch, main material and obstruction flag per document."""
    df = documents_df.withColumn("all", plane_list("material", "area", "pitch"))
    df = df.withColumn(
        "pitched",
        F.filter("all", lambda plane: (plane["area"] > 0) & plane["pitch"].isNotNull()),
    )

    def area_weighted_mean(pitch_fn: ElementFunction) -> Column:
        total = sum_values(
            col("pitched"), lambda plane: plane["area"] * pitch_fn(plane["pitch"])
        )
        return try_divide(
            total, sum_values(col("pitched"), lambda plane: plane["area"])
        )

    material_sort_keys = transform(
        value_counts(col("all.material")),
        lambda entry: struct(
            *alias_columns(rarity=-entry["count"], material=entry["value"])
        ),
    )
    entity_arrays = {
        "buildings": col(BUILDINGS),
        "planes": col("all"),
        "penetrations": raw_penetrations(),
        "obstructions": col(OBSTRUCTIONS),
    }
    return df.select(
        "doc_key",
        *(
            length(items).cast("long").alias(name)
            for name, items in entity_arrays.items()
        ),
        *alias_columns(
            area=sum_values(col("all.area"), positive),
            mean_pitch=area_weighted_mean(lambda pitch: pitch),
            mean_corrected_pitch=area_weighted_mean(RECOMMENDED_RANGES["pitch"].clamp),
            main_material=array_min(material_sort_keys)["material"],
            has_obstruction=has_real_obstruction(),
        ),
    )


def obstruction_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived obstruction is real, meaning it has a positive radius."""
    return flag_obstructions(archived(spark, data_dir, "radius"))
