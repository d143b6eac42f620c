"""Least-squares regressions on log output."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    shiftrightunsigned,
    size,
    sort_array,
    when,
    xxhash64,
)

from panelmill.accounts import KEY, year_range_window, filter_positive_observations
from panelmill.operators.graph_blocks import label_components
from panelmill.operators.joins import join_summary
from panelmill.sources.lake import load

MAX_PAIRWISE_SERIES_LENGTH = 200
# Tolerance relative to the initial squared error. Below this, only rounding error remains.
CONVERGENCE_TOLERANCE = 1e-30


def fit_trends(silver: DataFrame) -> DataFrame:
    """Fit a constant growth factor per municipality with three or more positive years, and project one year ahead."""
    fits = (
        filter_positive_observations(silver)
        .groupBy("municipio")
        .agg(
            count("*").cast("int").alias("observations"),
            F.max("ano").alias("last_year"),
            regr_slope("log_pib", "ano").alias("slope"),
            avg("ano").alias("mean_year"),
            avg("log_pib").alias("mean_log"),
        )
    )
    years_from_mean = col("last_year") - col("mean_year") + 1
    return fits.where(col("observations") >= 3).select(
        "municipio",
        "observations",
        "last_year",
        exp("slope").alias("growth_factor"),
        exp(col("mean_log") + col("slope") * years_from_mean).alias("projected_pib"),
    )


def municipality_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's fitted growth factor and one-year-ahead projection."""
    return fit_trends(load(spark, data_dir, "silver_panel"))


def fit_convergence(silver: DataFrame, horizon: int = 5) -> DataFrame:
    """Per base year, regress yearly log growth over the next ``horizon`` years on the log of the starting level."""
    initial_log = col("log_pib")
    growth = col("growth")
    future_pib = F.max("pib").over(year_range_window(horizon, horizon))
    pairs = filter_positive_observations(silver).withColumn(
        "growth", log(future_pib / col("pib")) / horizon
    )
    fits = (
        pairs.where(growth.isNotNull())
        .groupBy(col("ano").alias("base_year"))
        .agg(
            count("*").alias("observations"),
            regr_intercept(growth, initial_log).alias("intercept"),
            regr_slope(growth, initial_log).alias("slope"),
            when(F.min(growth) < F.max(growth), regr_r2(growth, initial_log)).alias(
                "r_squared"
            ),
            (F.min(initial_log) < F.max(initial_log)).alias("starts_differ"),
        )
    )
    return fits.where((col("observations") >= 3) & col("starts_differ")).drop(
        "starts_differ"
    )


def convergence_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate beta convergence. A negative slope means that smaller producers are catching up."""
    return fit_convergence(load(spark, data_dir, "silver_panel"))


def _build_year_edges(observations: DataFrame) -> DataFrame:
    """Build the weighted year graph that defines the least-squares problem after demeaning by municipality.

    A municipality with n years adds an edge of weight 1/n between each pair. To avoid too many pairs, long series use
    the equivalent star graph: an edge of weight 1 from each year to an auxiliary node. Municipalities with the same
    set of years are pre-aggregated.
    """
    series = observations.groupBy("municipio").agg(
        sort_array(collect_list("ano")).alias("years")
    )
    sources = series.groupBy("years").count().withColumn("one", explode("years"))
    is_short = size("years") <= MAX_PAIRWISE_SERIES_LENGTH
    auxiliary_node = shiftrightunsigned(xxhash64("years"), 2) + 2**32
    targets = when(is_short, col("years").cast("array<bigint>")).otherwise(
        array(auxiliary_node)
    )
    weight = F.sum(col("count") / when(is_short, size("years")).otherwise(1))
    return (
        sources.withColumn("other", explode(targets))
        .where("one < other")
        .groupBy("one", "other")
        .agg(weight)
    )


def _solve_normal_equations(
    src: np.ndarray, dst: np.ndarray, weights: np.ndarray, deviations: np.ndarray
) -> np.ndarray:
    """Solve the sparse normal equations by conjugate gradients, fixing each connected component's first node at 0."""
    num_nodes = len(deviations)
    is_free = label_components(src, dst, num_nodes) != np.arange(num_nodes)
    degrees = np.bincount(src, weights, num_nodes) + np.bincount(
        dst, weights, num_nodes
    )
    preconditioner = np.divide(1, degrees, out=np.zeros(num_nodes), where=is_free)

    effects = np.zeros(num_nodes)
    residuals = deviations
    direction = preconditioner * deviations
    error = initial_error = residuals @ direction
    while error > CONVERGENCE_TOLERANCE * initial_error:
        flows = weights * (direction[src] - direction[dst])
        laplacian_product = np.bincount(src, flows, num_nodes) - np.bincount(
            dst, flows, num_nodes
        )
        step = error / (direction @ laplacian_product)
        effects = effects + step * direction
        residuals = residuals - step * laplacian_product
        error, previous_error = residuals @ (preconditioner * residuals), error
        direction = preconditioner * residuals + error / previous_error * direction
    return effects


def _estimate_year_effects(observations: DataFrame) -> DataFrame:
    """Estimate each year's ``year_effect``. Spark aggregates the panel to one sum per year and one per graph edge."""
    deviation = col("log_pib") - avg("log_pib").over(Window.partitionBy("municipio"))
    by_year = (
        observations.withColumn("deviation", deviation)
        .groupBy("ano")
        .sum("deviation")
        .toArrow()
        .sort_by("ano")
    )
    years, deviations = (column.to_numpy() for column in by_year.columns)
    *endpoints, weights = (
        column.to_numpy()
        for column in _build_year_edges(observations).toArrow().columns
    )
    nodes = np.union1d(years, endpoints[1])
    effects = _solve_normal_equations(
        *np.searchsorted(nodes, endpoints),
        weights,
        np.pad(deviations, (0, len(nodes) - len(years))),
    )
    return observations.sparkSession.createDataFrame(
        pa.table({"ano": years, "year_effect": effects[: len(years)]})
    )


def fit_fixed_effects(silver: DataFrame) -> DataFrame:
    """Decompose each positive value into the product of a municipality level, a year index and a residual ratio.

    This is the exact least-squares solution for two-way fixed effects in log space. The index is 1 in the first year
    of each connected component, where two years are connected if a municipality is observed in both.
    """
    observations = filter_positive_observations(silver)
    adjusted_log = col("log_pib") - col("year_effect")
    with_year_effects = join_summary(
        observations, _estimate_year_effects(observations), "ano", spread="municipio"
    )
    fitted = with_year_effects.withColumn(
        "level", avg(adjusted_log).over(Window.partitionBy("municipio"))
    )
    return fitted.select(
        *KEY,
        exp("level").alias("municipality_level"),
        exp("year_effect").alias("year_index"),
        exp(adjusted_log - col("level")).alias("residual_ratio"),
    )


def panel_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return municipality levels and a national year index that is robust to gaps and new municipalities."""
    return fit_fixed_effects(load(spark, data_dir, "silver_panel"))
