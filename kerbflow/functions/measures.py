"""Exact arithmetic on weights and monetary amounts, stored as decimals with scale 2."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide

AMOUNT = "decimal(10,2)"
TOTAL = "decimal(20,2)"


def total(value: Column | str) -> Column:
    """Return the sum of the non-null values, or null if there are none."""
    return F.sum(value).cast(TOTAL)


def or_zero(value: Column | str) -> Column:
    """Coalesce a null count or total to 0."""
    return coalesce(value, lit(0))


def mean(value: Column | str) -> Column:
    """Return the mean as a double, since Spark's decimal mean would keep only six places."""
    return try_divide(F.sum(value).cast("double"), count(value))


def rounded_mean(value: Column | str) -> Column:
    """Return the mean rounded once to two decimal places, with ties away from zero (HALF_UP)."""
    return F.round(try_divide(F.sum(value), count(value)), 2).cast(AMOUNT)


def is_within_limit(value: Column, limit: Column) -> Column:
    """Return true if ``value`` is at most ``limit`` or either is null."""
    return ~(value > limit).eqNullSafe(True)


def to_hundredths(value: Column) -> Column:
    """Convert a scale-2 decimal to integer hundredths for exact arithmetic outside the JVM."""
    return (value * 100).cast("bigint")


def from_hundredths(value: Column) -> Column:
    """Convert integer hundredths back to a decimal. Inverse of :func:`to_hundredths`."""
    return (value * lit(Decimal("0.01"))).cast(TOTAL)
