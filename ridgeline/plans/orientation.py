"""Analyse roof orientation against the pitch and azimuth ranges recommended for panels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ridgeline.functions.angles import (
    RECOMMENDED_RANGES,
    AngleRange,
    pitch_band,
    sector_name,
)
from ridgeline.functions.lists import length, sum_values
from ridgeline.functions.values import holds, positive
from ridgeline.operators.columns import alias_columns
from ridgeline.operators.ordered import top_n_per_key, last_per_key
from ridgeline.plans.entities import (
    PLANE_KEY,
    archived,
    archived_planes,
    created_at,
    field,
    plane_list,
)

Ranges = Mapping[str, AngleRange]

_MEASURES = ("area", "pitch", "azimuth")


def get_latest_per_installation(
    documents: DataFrame, *summary_columns: Column
) -> DataFrame:
    """Return the `doc_key` and `summary_columns` of each installation's latest saved document.

    Summaries are computed first to avoid shuffling whole documents.
    """
    rows = documents.select(
        field("installation_id"), "doc_key", created_at(), *summary_columns
    )
    rows_with_id = rows.filter(col("installation_id").isNotNull())
    latest = last_per_key(rows_with_id, ["installation_id"], ["created_at", "doc_key"])
    return latest.drop("created_at")


def needs_correction(ranges: Ranges = RECOMMENDED_RANGES) -> Column:
    """Return whether a plane's pitch or azimuth is out of range, ignoring null angles."""
    pitch_out_of_range, azimuth_out_of_range = (
        ~ranges[name].contains(col(name)) for name in ("pitch", "azimuth")
    )
    return holds(pitch_out_of_range | azimuth_out_of_range)


def correction_impact(
    plane_rows: DataFrame, ranges: Ranges = RECOMMENDED_RANGES
) -> DataFrame:
    """Summarise the count, direction and magnitude of corrections per material and angle."""
    corrections = [
        struct(
            *alias_columns(
                angle=lit(name), move=angle_range.clamp(col(name)) - col(name)
            )
        )
        for name, angle_range in ranges.items()
    ]
    delta = col("move")
    magnitude = when(delta != 0, F.abs(delta))
    rows = plane_rows.select("material", inline(array(*corrections)))
    return rows.groupBy("material", "angle").agg(
        *alias_columns(
            missing=count_if(delta.isNull()),
            raised=count_if(delta > 0),
            lowered=count_if(delta < 0),
            unchanged=count_if(delta == 0),
            mean_shift=avg(magnitude),
            max_shift=F.max(magnitude),
        )
    )


def build_orientation_grid(plane_rows: DataFrame) -> DataFrame:
    """Aggregate plane count and area by compass sector and five-degree pitch band."""
    group_keys = alias_columns(
        sector=sector_name(col("azimuth")), pitch_band=pitch_band(col("pitch"))
    )
    grid = plane_rows.groupBy(*group_keys).agg(
        count("*").alias("planes"), F.sum("area").alias("area")
    )
    # The unpartitioned window is safe: the grid has at most 9 x 20 rows regardless of input size.
    return grid.withColumn(
        "share", col("planes") / F.sum("planes").over(Window.partitionBy())
    )


def recommended_area(
    documents: DataFrame, ranges: Ranges = RECOMMENDED_RANGES
) -> DataFrame:
    """Compute how much of each installation's latest roof is already within both angle ranges."""
    rows = documents.withColumn("all", plane_list(*_MEASURES))
    rows = rows.withColumn(
        "good", F.filter("all", lambda p: _count_ranges_met(p, ranges) == len(ranges))
    )
    latest = get_latest_per_installation(
        rows,
        *alias_columns(
            planes=length(col("all")).cast("long"),
            recommended_planes=length(col("good")).cast("long"),
            area=sum_values(col("all.area"), positive),
            recommended_area=sum_values(col("good.area"), positive),
        ),
    )
    return latest.withColumn(
        "recommended_share", try_divide("recommended_area", "area")
    )


def select_top_planes(
    documents: DataFrame, top_n: int = 3, ranges: Ranges = RECOMMENDED_RANGES
) -> DataFrame:
    """Return the top planes of each installation's latest roof, ranked by ranges met, then area."""

    def sort_key(plane: Column) -> Column:
        return struct(
            *alias_columns(
                less_met=-_count_ranges_met(plane, ranges),
                less_area=-plane["area"],
                building_no=plane["building_no"],
                plane_no=plane["plane_no"],
            )
        )

    candidates = F.filter(plane_list(*_MEASURES), lambda plane: plane["area"] > 0)
    top_planes = F.slice(sort_array(transform(candidates, sort_key)), 1, top_n)
    latest = get_latest_per_installation(documents, top_planes.alias("best"))
    return latest.select("*", posexplode("best").alias("position", "plane")).select(
        "installation_id",
        (col("position") + 1).alias("place"),
        "doc_key",
        "plane.building_no",
        "plane.plane_no",
        *alias_columns(ranges_met=-col("plane.less_met"), area=-col("plane.less_area")),
    )


def sample_corrected_planes(
    plane_rows: DataFrame,
    size: int = 20,
    seed: int = 0,
    ranges: Ranges = RECOMMENDED_RANGES,
) -> DataFrame:
    """Uniformly sample up to `size` planes per material from those that need correction.

    Sampling takes the lowest hashes of the plane keys, so it is deterministic for a given seed.
    """
    eligible = plane_rows.filter(needs_correction(ranges))
    sort_keys = [xxhash64(lit(seed), *PLANE_KEY), *PLANE_KEY]
    sampled = top_n_per_key(eligible, ["material"], sort_keys, size).drop("place")
    stratum_counts = eligible.groupBy(col("material").alias("stratum")).agg(
        count("*").alias("stratum_planes")
    )
    same_stratum = col("material").eqNullSafe(col("stratum"))
    return sampled.join(stratum_counts.hint("merge"), same_stratum).drop("stratum")


def angle_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the count and magnitude of angle corrections to archived planes, per material."""
    return correction_impact(
        archived_planes(spark, data_dir, "material", "pitch", "azimuth")
    )


def orientation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count and area of archived planes by compass sector and pitch band."""
    return build_orientation_grid(archived_planes(spark, data_dir, *_MEASURES))


def recommended_area_per_installation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each installation's roof area that already has the recommended pitch and azimuth."""
    return recommended_area(archived(spark, data_dir, *_MEASURES))


def best_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-ranked planes for each installation."""
    return select_top_planes(archived(spark, data_dir, *_MEASURES))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 20 corrected planes per material for manual review."""
    columns = (*PLANE_KEY, "material", "pitch", "azimuth")
    return sample_corrected_planes(archived_planes(spark, data_dir, *columns))


def _count_ranges_met(plane: Column, ranges: Ranges) -> Column:
    return sum(
        holds(angle_range.contains(plane[name])).cast("int")
        for name, angle_range in ranges.items()
    )
