"""Sums per entity and period. Map-side partial aggregation keeps any one task from receiving all rows of a hot key."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc_nulls_first,
    col,
    count,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from panelmill.functions.numbers import sum_or_zero
from panelmill.functions.text import column_named
from panelmill.spec import Names, as_list

ENTITY_BUCKETS = 2048


def _total(value: str, decimals: int | None) -> Column:
    if decimals is None:
        return F.sum(value)
    decimal_value = col(value).try_cast(f"decimal(28,{decimals})")
    overflow_value = when(decimal_value.isNull(), col(value))
    return when(
        count(value) > 0,
        sum_or_zero(decimal_value).cast("double") + sum_or_zero(overflow_value),
    )


def entity_period_totals(
    df: DataFrame,
    entity: Names,
    period: str,
    value: str,
    output_col: str,
    decimals: int | None = None,
) -> DataFrame:
    """Sum ``value`` per entity and period into ``output_col``; see `PanelSpec` for ``decimals``."""
    return df.groupBy(*as_list(entity), period).agg(
        _total(value, decimals).alias(output_col)
    )


def consolidate_panel(
    df: DataFrame, entity: Names, period: str, value: str, decimals: int | None = None
) -> DataFrame:
    """Aggregate to one row per entity and period by summing ``value``."""
    return entity_period_totals(df, entity, period, value, value, decimals)


def split_for_preaggregation(
    df: DataFrame, entity: Names, period: str
) -> tuple[DataFrame, DataFrame]:
    """Split the input into rows worth pre-aggregating before `consolidate_by_entity` and the remaining rows.

    Pre-aggregation adds a second shuffle, which pays off above two rows per entity and period. One eager scan of the
    key columns estimates that ratio for a fixed `ENTITY_BUCKETS` hash buckets of entities. Every row is in exactly
    one output, so the estimate affects only performance. Each output rescans the input.
    """
    entity_hash = xxhash64(*map(column_named, as_list(entity)))
    bucket = pmod(entity_hash, lit(ENTITY_BUCKETS))
    key_count = approx_count_distinct(
        xxhash64(entity_hash, column_named(period)), rsd=0.2
    )
    buckets = df.groupBy(bucket.alias("bucket")).agg(
        (count("*") > 2 * key_count).alias("is_crowded")
    )
    should_preaggregate = bucket.isin(
        [row.bucket for row in buckets.where("is_crowded").collect()]
    )
    return df.where(should_preaggregate), df.where(~should_preaggregate)


def consolidate_by_entity(
    df: DataFrame, entity: Names, period: str, values: Names
) -> DataFrame:
    """Like `consolidate_panel`, but a downstream window or join by entity needs no additional shuffle or sort.

    Rows are shuffled without partial aggregation, so hot keys must be pre-aggregated; see `split_for_preaggregation`.
    The sums use a window over the sorted rows, because a hash aggregation would compete with the sort for memory.
    """
    key_window = Window.partitionBy(*as_list(entity), period).orderBy(period)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = [F.sum(name).over(unbounded_window).alias(name) for name in as_list(values)]
    numbered = df.repartition(*as_list(entity)).select(
        *as_list(entity), period, *sums, row_number().over(key_window).alias("_copy")
    )
    return numbered.where(col("_copy") == 1).drop("_copy")


def period_totals(
    df: DataFrame, period: str, value: str, output_col: str, decimals: int | None = None
) -> DataFrame:
    """Sum ``value`` across all entities into ``output_col``, sorted by period."""
    return sort_by_period(
        entity_period_totals(df, (), period, value, output_col, decimals), period
    )


def sort_by_period(df: DataFrame, period: str, then_by: Names = ()) -> DataFrame:
    """Sort rows by period, nulls first. A large period can span several partitions only if ``then_by`` is given."""
    return df.orderBy(asc_nulls_first(period), *as_list(then_by))


def in_periods(period: str, periods: Collection) -> Column:
    """Build a null-safe predicate for whether a row's period is in ``periods``, which may include ``None``."""
    matches = col(period).isin([value for value in periods if value is not None])
    return (
        matches | col(period).isNull()
        if None in periods
        else matches & col(period).isNotNull()
    )
