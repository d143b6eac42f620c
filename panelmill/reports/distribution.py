"""Yearly distributions of municipal output and growth, computed without moving a whole year into one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from panelmill.accounts import KEY, previous_year_value, filter_valid_observations
from panelmill.functions.numbers import percent_change
from panelmill.operators.joins import join_summary
from panelmill.operators.medians import exact_median
from panelmill.operators.ordered import number_rows
from panelmill.sources.lake import load
from panelmill.sources.scratch import materialize

# The median absolute deviation of a normal distribution, in standard deviations.
NORMAL_MAD = 0.6745


def measure_concentration(silver: DataFrame) -> DataFrame:
    """Compute each year's exact median, Gini and Herfindahl indices, and the share of the top ten producers."""
    # Tie order affects none of these metrics, so a hash of the name is enough to split long runs of equal values.
    values = filter_valid_observations(silver).select(
        "ano", "pib", F.hash("municipio").alias("tie_breaker")
    )
    ranked = number_rows(values, "ano", ["pib", "tie_breaker"])
    pib = col("pib")
    rank = col("position")
    group_size = col("group_size")
    total, count = F.sum(pib), F.count("*")
    centred_rank = 2 * rank - group_size - 1
    return ranked.groupBy("ano").agg(
        count.alias("municipality_count"),
        avg(when(F.abs(centred_rank) <= 1, pib)).alias("median_pib"),
        try_divide(F.sum(centred_rank * pib), count * total).alias("gini"),
        try_divide(F.sum(pib * pib), total * total).alias("herfindahl"),
        try_divide(F.sum(when(rank > group_size - 10, pib)), total).alias(
            "top_ten_share"
        ),
    )


def concentration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the concentration of farm output in each year."""
    return measure_concentration(load(spark, data_dir, "silver_panel"))


def count_quintile_transitions(silver: DataFrame) -> DataFrame:
    """Count municipalities by year, previous-year quintile and current quintile; 5 is the top quintile."""
    ranked = number_rows(filter_valid_observations(silver), "ano", ["pib", "municipio"])
    quintiles = ranked.select(
        *KEY, expr("int(1 + 5 * (position - 1) div group_size)").alias("to_quintile")
    )
    transitions = quintiles.withColumn(
        "from_quintile", previous_year_value("to_quintile")
    ).dropna(subset="from_quintile")
    counts = transitions.groupBy("ano", "from_quintile", "to_quintile").agg(
        F.count("*").alias("municipality_count")
    )
    from_quintile_total = F.sum("municipality_count").over(
        Window.partitionBy("ano", "from_quintile")
    )
    return counts.withColumn("share", col("municipality_count") / from_quintile_total)


def quintile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how municipalities move between quintiles of the national distribution."""
    return count_quintile_transitions(load(spark, data_dir, "silver_panel"))


def find_growth_outliers(silver: DataFrame, limit: float = 3.5) -> DataFrame:
    """Return year-on-year growth rates whose absolute modified z-score within their year exceeds ``limit``.

    The score uses exact medians rather than means, so outliers cannot mask each other.
    """
    base = col("base")
    rate = col("crescimento_percentual")
    with_base = (
        filter_valid_observations(silver)
        .withColumn("base", previous_year_value("pib"))
        .where(base > 0)
    )
    rates = materialize(
        with_base.select(
            *KEY, percent_change(col("pib"), base).alias("crescimento_percentual")
        )
    )

    medians = exact_median(rates, "ano", "crescimento_percentual", "median_growth")
    deviation = rate - col("median_growth")
    centred = join_summary(rates, medians, "ano", spread="municipio").withColumn(
        "deviation", F.abs(deviation)
    )
    with_mad = join_summary(
        centred,
        exact_median(centred, "ano", "deviation", "mad"),
        "ano",
        spread="municipio",
    )
    scored = with_mad.select(
        *KEY,
        rate,
        "median_growth",
        try_divide(NORMAL_MAD * deviation, "mad").alias("score")
    )
    return scored.where(F.abs("score") > limit)


def growth_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outliers among municipal growth rates, which often indicate data errors."""
    return find_growth_outliers(load(spark, data_dir, "silver_panel"))


def estimate_percentiles(
    silver: DataFrame,
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate each year's percentiles in a single pass, with a relative rank error of at most ``1 / accuracy``."""
    sketch = percentile_approx(
        "pib", [percentile / 100 for percentile in percentiles], accuracy
    )
    by_year = (
        filter_valid_observations(silver)
        .groupBy("ano")
        .agg(F.count("*").alias("row_count"), sketch.alias("estimates"))
    )
    estimates = by_year.select(
        "ano", "row_count", posexplode("estimates").alias("place", "estimate")
    )
    return estimates.select(
        "ano",
        get(lit(list(percentiles)), "place").alias("percent"),
        "row_count",
        "estimate",
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate percentiles of municipal output, for use as bin edges in maps and charts."""
    return estimate_percentiles(load(spark, data_dir, "silver_panel"))
