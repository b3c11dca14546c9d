"""Numeric helpers that tolerate dirty input and keep rankings deterministic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BILLION = 1e9


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null."""
    return F.abs(value) < float("inf")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def norm_product(left_sum_squares: Column, right_sum_squares: Column) -> Column:
    """Compute the product of two vectors' L2 norms from their sums of squares."""
    return F.sqrt(left_sum_squares * right_sum_squares)


def round9(value: Column) -> Column:
    """Round to nine decimal places, rounding half away from zero.

    Scores are rounded before ranking so that floating-point noise cannot break a tie.
    Spark's ``round`` allocates a ``BigDecimal`` per value, too slow for every candidate score.
    """
    scaled = value * BILLION
    nearest = F.rint(scaled)
    is_halfway = F.abs(scaled - nearest) == 0.5
    rounded = F.when(is_halfway, scaled + F.signum(scaled) * 0.5).otherwise(nearest)
    # Adding zero normalizes -0.0 to 0.0.
    return rounded / BILLION + 0.0
