"""Parsing and validation of raw values: null markers, numbers and format versions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Strings that producers use for missing values. Matching is exact and case-sensitive.
NULL_MARKERS = ("", "None", "none")

# Document format versions that the jobs support.
SUPPORTED_VERSIONS = ("v1", "v2", "v3")

# Spark's cast is too permissive: it also accepts "NaN", "1d" and hexadecimal floats.
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def is_null_marker(text: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Return whether the text is a null marker."""
    return text.isin(*markers)


def clean_text(text: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace null markers with null, leaving other text unchanged."""
    return when(~is_null_marker(text, markers), text)


def is_finite(value: Column) -> Column:
    """Return whether a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def number(measure: Column) -> Column:
    """Parse a measure as a finite decimal number, ignoring surrounding spaces; null if invalid."""
    value = measure.try_cast("double")
    return when(measure.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def is_unreadable(measure: Column) -> Column:
    """Return whether a measure contains text that is neither a null marker nor a valid number."""
    return clean_text(measure).isNotNull() & number(measure).isNull()


def positive(value: Column) -> Column:
    """Return the value if it is greater than zero, otherwise null."""
    return when(value > 0, value)


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def is_supported(
    version: Column, versions: Sequence[str] = SUPPORTED_VERSIONS
) -> Column:
    """Return whether the version exactly matches one of `versions`; false for a null version."""
    return version.isNotNull() & version.isin(*versions)
