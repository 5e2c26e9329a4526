"""Helpers for parsing and validating numeric values."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.columns import ColumnOrName, as_column

# Matches the start of every string that Spark can cast to a double.
NUMBER_PREFIX_PATTERN = r"^[\x00-\x20]*[+-]?(?:[\d.]|(?i:nan|inf))"

# The median absolute deviation of a normal distribution, in standard deviations.
MAD_PER_SIGMA = 0.6745


def parse_number(text: ColumnOrName) -> Column:
    """Parse text as a double, or null. Accepts padding, exponents, ``72F``, ``NaN`` and ``inf``.

    A failed cast throws a costly exception inside Spark, so non-numeric words are excluded first.
    """
    text = as_column(text)
    return F.when(text.rlike(NUMBER_PREFIX_PATTERN), text.try_cast("double"))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinities. Spark orders NaN above every other double."""
    return F.isnotnull(value) & (F.abs(value) <= sys.float_info.max)


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), as_column(value))


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def robust_z_score(
    value: ColumnOrName, median: ColumnOrName, mad: ColumnOrName
) -> Column:
    """Compute the modified z-score from the median and MAD; null if ``mad`` is 0."""
    return F.try_divide(MAD_PER_SIGMA * (as_column(value) - as_column(median)), mad)
