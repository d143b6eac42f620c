"""Arithmetic on amounts and years."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above positive infinity."""
    return F.abs(value) < math.inf


def is_valid_amount(amount: Column) -> Column:
    """Check that an amount is finite and non-negative."""
    return (amount >= 0) & (amount < math.inf)


def exceeds_tolerance(new: Column, old: Column, rel_tol: float) -> Column:
    """Check whether the change relative to ``old`` exceeds ``rel_tol``. Non-finite values are compared exactly."""
    return when(
        is_finite(new) & is_finite(old), F.abs(new - old) > rel_tol * F.abs(old)
    ).otherwise(new != old)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the unrounded percent change, or null if ``previous`` is zero."""
    return try_divide(current - previous, previous) * 100


def annual_percent_change(current: Column, previous: Column, years: Column) -> Column:
    """Return the compound annual growth rate (CAGR) in percent, or null if ``previous`` is zero."""
    return (F.pow(try_divide(current, previous), try_divide(lit(1.0), years)) - 1) * 100


def years_between(start_year: Column, end_year: Column) -> Column:
    """Return the difference between two years as a bigint, so that outlier years cannot cause an overflow."""
    return end_year.cast("bigint") - start_year


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
