"""Exact medians of groups that are too large to sort in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    least,
    percentile_approx,
    when,
)

from panelmill.operators.joins import join_summary
from panelmill.spec import Names, as_list

SKETCH_ACCURACY = 10_000


def exact_median(df: DataFrame, by: Names, value: str, output_col: str) -> DataFrame:
    """Return the median of each group's non-null values, averaging the middle two for an even count.

    A quantile sketch gives bounds that are guaranteed to contain the median. Clamping values to these bounds
    preserves the median and lets the clamped values be counted before the shuffle. Only the distinct values between
    the bounds, under 0.1% of a large group, are sorted. The input is scanned twice.
    """
    group_cols = as_list(by)
    values = df.select(*group_cols, value).where(col(value).isNotNull())
    margin = 3 / SKETCH_ACCURACY
    sketch = percentile_approx(value, [0.5 - margin, 0.5 + margin], SKETCH_ACCURACY)
    # Skip clamping for small groups, where the margin is less than one row.
    bounds = values.groupBy(*group_cols).agg(
        count("*").alias("_size"),
        when(count("*") > SKETCH_ACCURACY, sketch).alias("_bounds"),
    )

    clamped = least(greatest(value, get("_bounds", 0)), get("_bounds", 1))
    counts = (
        join_summary(values, bounds, group_cols, spread=value)
        .groupBy(*group_cols, "_size", clamped.alias(value))
        .count()
    )
    running_count = F.sum("count").over(Window.partitionBy(*group_cols).orderBy(value))
    lower = F.min(when(2 * col("_through") >= col("_size"), col(value)))
    upper = F.min(when(2 * col("_through") > col("_size"), col(value)))
    return (
        counts.withColumn("_through", running_count)
        .groupBy(*group_cols)
        .agg((lower / 2 + upper / 2).alias(output_col))
    )
