"""Assertions for results that contain arrays and nested structs."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame


def _to_hashable(value: object) -> object:
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def assert_rows_exactly_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match exactly in any order, including duplicate counts."""
    actual_counts = Counter(map(_to_hashable, actual.collect()))
    expected_counts = Counter(map(_to_hashable, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        len(unexpected) + len(missing) == 0
    ), f"found {str(unexpected)[:500]}, wanted {str(missing)[:500]}"
