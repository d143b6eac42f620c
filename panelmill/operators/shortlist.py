"""Incremental maintenance of each period's top rows without rescanning the whole panel.

A shortlist holds many more of a period's top rows than are reported, along with a threshold, ``floor``. It includes
every row above that value, or all rows if the floor is null. Changes are applied only to the shortlist. A period has
to be rebuilt only when too few rows remain above its floor (Yi et al., "Efficient Maintenance of Materialized Top-k
Views", 2003).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, when

from panelmill.operators.changes import apply_changes
from panelmill.operators.joins import join_null_safe
from panelmill.operators.ranking import RANK, top_n_per_period
from panelmill.spec import PanelSpec


def build_shortlist(panel: DataFrame, spec: PanelSpec, size: int) -> DataFrame:
    """Return the top ``size`` rows of each period with the period's ``floor``."""
    top_rows = top_n_per_period(
        panel.select(*spec.key, spec.value), spec.entity, spec.period, spec.value, size
    )
    floor = F.max(when(col(RANK) == size, col(spec.value))).over(
        Window.partitionBy(spec.period)
    )
    return top_rows.withColumn("floor", floor).drop(RANK)


def get_shortlisted_rows(shortlist: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the panel rows in a shortlist, excluding placeholder rows."""
    return shortlist.where(col(spec.value).isNotNull()).drop("floor")


def update_shortlist(
    shortlist: DataFrame,
    changes: DataFrame,
    is_delete: Column,
    spec: PanelSpec,
    size: int,
) -> DataFrame:
    """Apply changes, one per key, to the shortlist. An emptied period keeps a placeholder row with a null value."""
    updated = build_shortlist(
        apply_changes(
            get_shortlisted_rows(shortlist, spec), changes, spec.key, is_delete
        ),
        spec,
        size,
    )
    previous_floors = shortlist.groupBy(spec.period).agg(
        F.max("floor").alias("earlier_floor")
    )
    joined = join_null_safe(updated, previous_floors, spec.period, "full")
    return joined.withColumn("floor", greatest("floor", "earlier_floor")).drop(
        "earlier_floor"
    )


def find_exhausted_periods(shortlist: DataFrame, spec: PanelSpec, n: int) -> DataFrame:
    """Return the periods whose top ``n`` could include a row that is not in the shortlist."""
    count_above_floor = count_if(col(spec.value) > col("floor")).alias("certain")
    periods = (
        shortlist.where(col("floor").isNotNull())
        .groupBy(spec.period)
        .agg(count_above_floor)
    )
    return periods.where(col("certain") < n).select(spec.period)
