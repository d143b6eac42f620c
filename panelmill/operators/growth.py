"""Growth between consecutive observations of an entity.

The panel must be unique per entity and period. Each window partition then holds at most one row per period,
regardless of how many raw rows the entity had.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, lag

from panelmill.functions.numbers import percent_change
from panelmill.operators.cleanse import filter_non_negative
from panelmill.spec import Names, as_list


def with_previous_value(
    panel: DataFrame, entity: Names, period: str, value: str, prev_col: str
) -> DataFrame:
    """Add the value of the entity's previous observation, regardless of gaps. The null period sorts first."""
    window = Window.partitionBy(*as_list(entity)).orderBy(asc_nulls_first(period))
    return panel.withColumn(prev_col, lag(value).over(window))


def with_growth(
    panel: DataFrame,
    entity: Names,
    period: str,
    value: str,
    prev_col: str,
    growth_col: str,
) -> DataFrame:
    """Add the previous value and the percent change from it, keeping every row."""
    lagged = with_previous_value(panel, entity, period, value, prev_col)
    return lagged.withColumn(growth_col, percent_change(col(value), col(prev_col)))


def filter_has_previous(df: DataFrame, prev_col: str) -> DataFrame:
    """Keep rows with a non-negative previous value, which excludes each entity's first row."""
    return filter_non_negative(df, prev_col)


def period_growth(
    panel: DataFrame,
    entity: Names,
    period: str,
    value: str,
    prev_col: str,
    growth_col: str,
) -> DataFrame:
    """Return all but each entity's first observation with its percent change, null if the previous value is zero."""
    return filter_has_previous(
        with_growth(panel, entity, period, value, prev_col, growth_col), prev_col
    )
