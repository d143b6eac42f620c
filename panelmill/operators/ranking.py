"""Rankings within a period by descending value, with ties broken by entity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, desc, row_number

from panelmill.operators.ordered import Order, number_rows
from panelmill.spec import Names, as_list

RANK = "rank"


def _ranking_order(entity: Names, value: str) -> Order:
    return [desc(value), *[asc_nulls_first(name) for name in as_list(entity)]]


def rank_in_period(
    panel: DataFrame, entity: Names, period: Names, value: str
) -> DataFrame:
    """Add a 1-based ``rank`` without gaps or ties. No single task has to hold a whole period."""
    numbered = number_rows(panel, period, _ranking_order(entity, value))
    return numbered.select(*panel.columns, col("position").cast("int").alias(RANK))


def filter_rank(ranked: DataFrame, n: int) -> DataFrame:
    """Keep rows with a rank of at most ``n``."""
    return ranked.where(col(RANK) <= n)


def top_n_per_period(
    panel: DataFrame, entity: Names, period: Names, value: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` rows of each period with their ``rank``; ties never add extra rows.

    Spark's window group limit optimization trims each task's rows to ``n`` per period before the shuffle, but only
    if ``n`` is within the session's threshold. For larger ``n``, the full ranking is computed and filtered instead.
    """
    if n > int(
        panel.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return filter_rank(rank_in_period(panel, entity, period, value), n)
    window = Window.partitionBy(*as_list(period)).orderBy(
        *_ranking_order(entity, value)
    )
    return filter_rank(panel.withColumn(RANK, row_number().over(window)), n)
