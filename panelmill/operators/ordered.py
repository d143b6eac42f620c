"""Window functions for groups that are too large for one task, such as all rows of a year.

Range partitioning splits the sorted rows into slices of similar size, regardless of group boundaries. The sort order
should break all ties, because equal rows cannot be split across partitions. Each slice is processed independently,
and a summary with one row per slice and group supplies what it needs from the others. The slices are materialized
first, because their range boundaries could change on recomputation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from panelmill.operators.joins import join_summary
from panelmill.sources.scratch import materialize
from panelmill.spec import Names, as_list

Order = Sequence[Column | str]

BLOCK_BITS = 16


def number_rows(
    df: DataFrame, by: Names, order_by: Order, accumulate: str | None = None
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group in the given order, and ``group_size``.

    If ``accumulate`` is set, also add that column's ``running_total`` through the current row and its ``group_total``.
    This requires a second shuffle, for which the slices are split into blocks small enough to distribute evenly.
    """
    slice_id = shiftright("_place", BLOCK_BITS) if accumulate else spark_partition_id()
    return number_slices(df.orderBy(*as_list(by), *order_by), by, slice_id, accumulate)


def number_distinct_periods(df: DataFrame, period: str) -> DataFrame:
    """Return the distinct periods with their 1-based ``position`` and the period count as ``group_size``."""
    return number_rows(df.select(period).distinct(), [], [period])


def number_slices(
    df: DataFrame, by: Names, slice_id: Column, accumulate: str | None = None
) -> DataFrame:
    """Like `number_rows` without the sort. Rows must already be in ordered slices, each within a single partition."""
    group_cols = as_list(by)
    sliced = materialize(
        df.withColumn("_place", monotonically_increasing_id()).withColumn(
            "_slice", slice_id
        )
    )

    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy("_slice")
    slice_stats = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(
            count("*").alias("_rows"),
            F.max("_place").alias("_last"),
            F.sum(accumulate or lit(0)).alias("_sum"),
        )
        .withColumns(
            {
                "_rows_through": F.sum("_rows").over(running_window),
                "group_size": F.sum("_rows").over(group_window),
            }
        )
    )
    new_cols = [
        (col("_rows_through") - (col("_last") - col("_place"))).alias("position"),
        "group_size",
    ]

    if accumulate:
        preceding_sum = F.sum("_sum").over(
            running_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        total = F.sum("_sum").over(
            running_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        slice_stats = slice_stats.withColumns(
            {"_sum_before": coalesce(preceding_sum, lit(0)), "group_total": total}
        )
        slice_running_sum = F.sum(accumulate).over(
            Window.partitionBy("_slice", *group_cols).orderBy("_place")
        )
        new_cols += [
            (col("_sum_before") + slice_running_sum).alias("running_total"),
            "group_total",
        ]

    return join_summary(
        sliced, slice_stats, [*group_cols, "_slice"], spread="_place"
    ).select(*df.columns, *new_cols)


def with_next_value(
    df: DataFrame, by: Names, order_by: str, output_col: str
) -> DataFrame:
    """Add the next greater ``order_by`` value in the group. That column must be non-null and unique per group."""
    group_cols = as_list(by)
    sliced = materialize(
        df.repartitionByRange(*group_cols, order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    first_rows = (
        sliced.groupBy("_slice")
        .agg(F.min(struct(*group_cols, order_by)).alias("head"))
        .select("head.*")
    )
    slice_starts = first_rows.groupBy(*group_cols).agg(
        collect_list(order_by).alias("_slice_starts")
    )

    next_in_slice = lead(order_by).over(
        Window.partitionBy(*group_cols, "_slice").orderBy(order_by)
    )
    next_slice_start = array_min(
        F.filter("_slice_starts", lambda start: start > col(order_by))
    )
    joined = join_summary(
        sliced.withColumn(output_col, next_in_slice),
        slice_starts,
        group_cols,
        spread=order_by,
        how="left",
    )
    return joined.withColumn(output_col, coalesce(output_col, next_slice_start)).drop(
        "_slice", "_slice_starts"
    )
