"""Arithmetic expressions that handle nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values equal to this many decimal places are treated as ties, so summation order cannot affect rankings.
TIE_DECIMALS = 9


def double(value: float | None) -> Column:
    """Return a literal of type double, even if the value is null."""
    return F.lit(value).cast("double")


def total(value: Column | str) -> Column:
    """Sum the column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def clip(value: Column, lower: float | None, upper: float | None) -> Column:
    """Clip the value to the given bounds. Unlike `least(greatest(...))`, this preserves nulls."""
    lower_bound = double(lower)
    upper_bound = double(upper)
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
