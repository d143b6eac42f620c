"""National ranking reports and rank changes over time. Ties are always broken by municipality name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    try_add,
    try_divide,
    when,
)

from panelmill.accounts import (
    FARM_OUTPUT,
    KEY,
    next_year_value,
    previous_year_value,
    filter_valid_observations,
    series_window,
)
from panelmill.functions.numbers import percent_change, years_between
from panelmill.operators.ordered import number_rows
from panelmill.operators.ranking import RANK, rank_in_period, top_n_per_period
from panelmill.plans.gold import municipality_totals
from panelmill.sources.lake import load


def rank_within_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every silver panel row within its year, including rows with a null name or year."""
    return rank_in_period(
        municipality_totals(spark, data_dir),
        "municipio",
        "ano",
        FARM_OUTPUT.entity_total,
    )


def compute_cumulative_shares(silver: DataFrame) -> DataFrame:
    """Compute each observation's rank, share of the yearly total and cumulative share in rank order."""
    ranked = number_rows(
        filter_valid_observations(silver),
        "ano",
        [desc("pib"), "municipio"],
        accumulate="pib",
    )
    return ranked.select(
        *KEY,
        "pib",
        col("position").cast("int").alias(RANK),
        try_divide("pib", "group_total").alias("share"),
        try_divide("running_total", "group_total").alias("cumulative_share"),
    )


def cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of the national total by year and rank."""
    return compute_cumulative_shares(load(spark, data_dir, "silver_panel"))


def find_rank_movers(silver: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` largest year-over-year rank gains and the ``n`` largest rank losses for each year."""
    ranked = rank_in_period(
        filter_valid_observations(silver), "municipio", "ano", "pib"
    )
    with_previous_rank = ranked.select(
        *KEY, col(RANK).alias("place"), previous_year_value(RANK).alias("previous_rank")
    )
    rank_gain = col("previous_rank") - col("place")
    rank_changes = with_previous_rank.where(rank_gain != 0).withColumns(
        {
            "direction": when(rank_gain > 0, "up").otherwise("down"),
            "distance": F.abs(rank_gain),
        }
    )
    return top_n_per_period(
        rank_changes, "municipio", ["ano", "direction"], "distance", n
    ).select(
        "ano",
        "direction",
        col(RANK).alias("mover_no"),
        "municipio",
        col("place").alias(RANK),
        "previous_rank",
        rank_gain.alias("places_gained"),
    )


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the municipalities with the largest year-over-year rank gains and losses."""
    return find_rank_movers(load(spark, data_dir, "silver_panel"))


def summarize_top_n_tenure(silver: DataFrame, n: int = 10) -> DataFrame:
    """Summarize tenure, best rank and streaks for each municipality that ever ranked in a yearly top ``n``."""
    top_n = top_n_per_period(
        filter_valid_observations(silver), "municipio", "ano", "pib", n
    )
    # Gaps and islands: year minus row number is constant within a streak of consecutive years.
    with_streak_id = top_n.withColumn(
        "run", years_between(row_number().over(series_window()), col("ano"))
    )
    streaks = with_streak_id.groupBy("municipio", "run").agg(
        count("*").alias("years"),
        F.min("ano").alias("start"),
        F.max("ano").alias("end"),
        F.min(RANK).alias(RANK),
    )
    return streaks.groupBy("municipio").agg(
        F.sum("years").cast("int").alias("years_in_top"),
        F.min("start").alias("first_year"),
        F.max("end").alias("last_year"),
        F.min(RANK).alias("best_rank"),
        F.max("years").cast("int").alias("longest_streak"),
        count("*").cast("int").alias("entries"),
    )


def top_ten_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tenure and streaks of each municipality that reached the yearly top ten."""
    return summarize_top_n_tenure(load(spark, data_dir, "silver_panel"))


def _totals_with_previous_year(observations: DataFrame) -> DataFrame:
    """Pair each year's ``total`` with the previous year's (``base``) in one scan, dropping years missing either."""
    yearly_totals = observations.groupBy(col("ano").alias("year")).agg(
        F.sum("pib").alias("pib")
    )
    exploded = yearly_totals.withColumn(
        "ano", explode(array("year", try_add("year", lit(1))))
    )
    is_same_year = col("ano") == col("year")
    pib = col("pib")
    agg_exprs = F.max(when(is_same_year, pib)).alias("total"), F.max(
        when(~is_same_year, pib)
    ).alias("base")
    return exploded.groupBy("ano").agg(*agg_exprs).dropna()


def find_growth_contributors(silver: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` municipalities with the largest absolute year-over-year change in each year.

    Contributions are in percentage points of national growth. A municipality missing from one of the two years
    counts as 0 in that year, so the changes across all municipalities sum to the change in the national total.
    """
    observations = filter_valid_observations(silver)
    year, pib = col("ano"), col("pib")
    next_year = try_add(year, lit(1))
    with_adjacent = observations.withColumns(
        {"before": previous_year_value("pib"), "after": next_year_value("pib")}
    )
    yoy_change = struct(year, (pib - coalesce("before", lit(0.0))).alias("pib_change"))
    exit_change = struct(
        when(col("after").isNull(), next_year).alias("ano"),
        (0.0 - pib).alias("pib_change"),
    )
    changes = with_adjacent.select(
        "municipio", inline(array(yoy_change, exit_change))
    ).where(year.isNotNull())
    top_changes = top_n_per_period(
        changes.withColumn("size", F.abs("pib_change")), "municipio", "ano", "size", n
    )
    return top_changes.join(_totals_with_previous_year(observations), "ano").select(
        "ano",
        RANK,
        "municipio",
        "pib_change",
        (try_divide("pib_change", "base") * 100).alias("contribution_points"),
        percent_change(col("total"), col("base")).alias("national_growth_percent"),
    )


def growth_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the municipalities that contributed most to each year's change in the national total."""
    return find_growth_contributors(load(spark, data_dir, "silver_panel"))
