"""Parsers for raw cell values. Unparseable values become null instead of failing the job."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring_index, translate, trim, upper, when

# Number formats used in the raw files.
INTEGER = r"[+-]?\d+"
YEAR_PATTERN = INTEGER + r"(?:\.\d*)?"
DOT_DECIMAL_PATTERN = r"[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|Infinity)|NaN"
COMMA_DECIMAL_PATTERN = r"[+-]?(?:\d+|\d{1,3}(?:\.\d{3})+),\d+"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^\s*+(?:{pattern})\s*+\z")


def empty_to_null(cell: Column) -> Column:
    """Convert empty strings to null, as a CSV reader does."""
    text = cell.cast("string")
    return when(text != "", text)


def normalize_entity(cell: Column) -> Column:
    """Trim spaces and convert to uppercase, preserving accents, tabs and non-breaking spaces."""
    return upper(trim(cell))


def cast_period(cell: Column) -> Column:
    """Parse a year as a 32-bit integer, truncating any fractional part."""
    text = cell.cast("string")
    return when(
        _matches_pattern(text, YEAR_PATTERN),
        substring_index(text, ".", 1).try_cast("int"),
    )


def matches_any_period(cell: Column, periods: Collection[int]) -> Column:
    """Check whether a raw value parses to one of the given periods.

    The substring predicate is logically redundant, but is pushed down to the Parquet reader so it can skip row groups.
    """
    contains_period = reduce(
        or_,
        [cell.cast("string").contains(str(abs(period))) for period in periods],
        lit(False),
    )
    return contains_period & cast_period(cell).isin(list(periods))


def cast_measure(cell: Column) -> Column:
    """Parse an amount that uses a dot as the decimal separator.

    The format is validated first because a plain cast also accepts Java literals such as ``12d`` and ``0x1p3``.
    """
    text = cell.cast("string")
    return when(_matches_pattern(text, DOT_DECIMAL_PATTERN), text.try_cast("double"))


def convert_decimal_comma(cell: Column) -> Column:
    """Convert a decimal-comma amount such as ``1.234,56`` to ``1234.56``; other values become null."""
    return when(
        cell.contains(",") & _matches_pattern(cell, COMMA_DECIMAL_PATTERN),
        translate(cell, ",.", "."),
    )


def cast_comma_measure(cell: Column) -> Column:
    """Parse a decimal-comma amount; values without a comma become null."""
    return convert_decimal_comma(cell).try_cast("double")
