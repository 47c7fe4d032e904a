"""Pitch and azimuth helpers: recommended ranges, clamping and compass sectors."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, lit, pmod, when


class AngleRange(NamedTuple):
    """An inclusive range of degrees that does not wrap around north."""

    low: float
    high: float

    def contains(self, angle: Column) -> Column:
        """Return whether the angle is within the range, or null if the angle is null."""
        return angle.between(self.low, self.high)

    def clamp(self, angle: Column) -> Column:
        """Clamp the angle to the range, preserving nulls."""
        low, high = self
        return when(angle < low, low).when(angle > high, high).otherwise(angle)


# The angles recommended for solar panels, in degrees.
RECOMMENDED_RANGES = {
    "pitch": AngleRange(30.0, 45.0),
    "azimuth": AngleRange(90.0, 270.0),
}

VALID_PITCH_RANGE = AngleRange(0.0, 90.0)

SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def sector_index(azimuth: Column) -> Column:
    """Return an azimuth's index in SECTORS; boundary values go to the next sector clockwise."""
    half_sectors = floor(azimuth % 360 / 22.5)
    return pmod(floor((half_sectors + 1) / 2), len(SECTORS)).cast("int")


def sector_name(azimuth: Column) -> Column:
    """Return the compass sector of an azimuth."""
    return get(lit(list(SECTORS)), sector_index(azimuth))


def pitch_band(pitch: Column, width: int = 5) -> Column:
    """Return the lower bound of the pitch's bucket, or null if it is outside the valid range."""
    return when(VALID_PITCH_RANGE.contains(pitch), floor(pitch / width) * width).cast(
        "int"
    )
