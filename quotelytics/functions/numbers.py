"""Numeric parsing, rounding and comparison helpers that do not raise on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts padding, "NaN", "1d" and hexadecimal.
_NUMBER_PATTERN = r"\A[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z"

# Doubles this large have no fractional part and may overflow the bigint that floor() returns.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def is_finite(number: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def to_number(text: Column) -> Column:
    """Parse text as a finite double, or null if invalid. Negative zero is normalized to zero."""
    number = text.try_cast("double")
    return F.when(is_finite(number) & text.rlike(_NUMBER_PATTERN), number + 0.0)


def to_whole_number(text: Column) -> Column:
    """Parse and truncate text to a bigint, or null if invalid. Integer strings keep all 64 bits."""
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint")).otherwise(
        to_number(text).try_cast("bigint")
    )


def round_half_up(number: Column, decimals: int) -> Column:
    """Round using ``floor(x * 10^decimals + 0.5) / 10^decimals`` in double precision.

    Thresholds apply to rounded rates, and built-in rounding differs between engines near a tie.
    This formula gives bit-identical results across engines.
    """
    scale = 10.0**decimals
    shifted = number * scale + 0.5
    return F.when(
        F.abs(shifted) < _INTEGRAL_DOUBLE_THRESHOLD, F.floor(shifted) / scale
    ).otherwise(number)


def percent_of(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator) * 100


def percent_change(previous: Column, current: Column) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is 0."""
    return percent_of(current - previous, previous)


def move_sign(previous: Column, current: Column) -> Column:
    """Return 1 for an increase, -1 for a decrease and 0 for no change."""
    return F.signum(current - previous).cast("int")


def percent_text(percent: Column) -> Column:
    """Format a percentage with one to three decimal places, such as ``2.0%`` or ``-0.125%``."""
    return F.concat(
        F.call_function("format_number", percent, F.lit("0.0##")), F.lit("%")
    )
