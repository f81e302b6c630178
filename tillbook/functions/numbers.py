"""Deterministic arithmetic that is independent of partitioning and row order.

Summing doubles such as 0.10 accumulates a floating-point error that depends on row order. That can
turn a zero total into a tiny divisor, or make a constant value compare greater than its own mean.
Amounts are therefore summed as *cents*: integer-valued doubles, whose sums are exact up to 2**53.
Unlike decimals, they stay primitive in generated code. Values with more digits, or of any magnitude
up to 1e306, are not truncated and fall back to ordinary floating-point addition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_PER_UNIT = 100.0
PERCENT_DECIMALS = 6

_READING_SCALE = 1e6
_FLOAT_TOLERANCE_DECIMALS = 6


def _apply_scale(value: Column, scale: float) -> Column:
    """Return ``value * scale``, as an exact integer whenever the decimal result is integral."""
    rounded = F.rint(value * scale)
    return F.when(rounded / scale == value, rounded).otherwise(value * scale)


def to_cents(amount: Column | str = "weekly_sales") -> Column:
    """Convert a monetary amount to cents for summation."""
    return _apply_scale(
        F.col(amount) if isinstance(amount, str) else amount, CENTS_PER_UNIT
    )


def round_cents(cents: Column) -> Column:
    """Round cents half away from zero, after removing floating-point error near the midpoint."""
    rounded = F.round(F.round(cents, _FLOAT_TOLERANCE_DECIMALS))
    return F.when(F.rint(cents) == cents, cents).otherwise(rounded)


def cents_to_amount(cents: Column) -> Column:
    """Convert cents to a monetary amount without rounding."""
    return cents / CENTS_PER_UNIT


def cents_to_rounded_amount(cents: Column | str = "cents") -> Column:
    """Convert cents to a monetary amount, rounded half away from zero to two decimals."""
    return cents_to_amount(
        round_cents(F.col(cents) if isinstance(cents, str) else cents)
    )


def stable_mean(column: str) -> Column:
    """Aggregate a column to a numerically stable mean that is safe to compare with its values.

    The result is exact for values with up to six decimals, and for any constant series.
    """
    total = F.sum(_apply_scale(F.col(column), _READING_SCALE))
    mean = F.try_divide(total, F.count(column) * _READING_SCALE)
    return F.least(F.greatest(mean, F.min(column)), F.max(column))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate non-null values to their weighted mean."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def percent_change(value: Column, baseline: Column) -> Column:
    """Return the percent change from ``baseline`` to ``value``, or null if the baseline is zero."""
    return F.try_divide((value - baseline) * 100, baseline)


def round_percent(percent: Column | str) -> Column:
    """Round a percentage half away from zero to six decimals for reporting."""
    return F.round(percent, PERCENT_DECIMALS)


def extrapolate(latest: Column, previous: Column) -> Column:
    """Linearly extrapolate the next value from ``previous`` and ``latest``."""
    return latest + (latest - previous)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
