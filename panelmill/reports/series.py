"""Per-municipality time series reports. Each shuffles the panel once, by municipality name."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sqrt,
    struct,
    try_add,
    try_divide,
    when,
)

from panelmill.accounts import (
    KEY,
    year_range_window,
    next_year_value,
    previous_year_value,
    filter_valid_observations,
    filter_positive_observations,
    series_window,
)
from panelmill.functions.numbers import (
    annual_percent_change,
    is_finite,
    percent_change,
    sum_or_zero,
    years_between,
)
from panelmill.operators.joins import join_summary
from panelmill.operators.ordered import number_distinct_periods
from panelmill.sources.lake import load


def interpolate_missing_years(silver: DataFrame) -> DataFrame:
    """Linearly interpolate the missing years between the first and last observation of each series.

    Only years that occur somewhere in the panel are filled, so an outlier year can't explode the row count.
    """
    observations = filter_valid_observations(silver)
    year_index = number_distinct_periods(observations, "ano").drop("group_size")
    intervals = join_summary(
        observations, year_index, "ano", spread="municipio"
    ).select(
        "municipio",
        col("ano").alias("start"),
        col("pib").alias("start_pib"),
        lead("ano").over(series_window()).alias("end"),
        lead("pib").over(series_window()).alias("end_pib"),
        sequence(
            "position", coalesce(lead("position").over(series_window()) - 1, "position")
        ).alias("positions"),
    )
    start = col("start")
    start_pib = col("start_pib")
    interval_years = years_between(start, col("end"))
    is_missing = col("ano") > start
    interpolated_pib = (
        start_pib
        + (col("end_pib") - start_pib)
        * years_between(start, col("ano"))
        / interval_years
    )
    return join_summary(
        intervals.withColumn("position", explode("positions")),
        year_index,
        "position",
        "municipio",
    ).select(
        *KEY,
        when(is_missing, interpolated_pib).otherwise(start_pib).alias("pib"),
        is_missing.alias("interpolated"),
        when(is_missing, interval_years - 1)
        .otherwise(0)
        .try_cast("int")
        .alias("gap_years"),
    )


def panel_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver panel with the missing years inside each series interpolated and flagged."""
    return interpolate_missing_years(load(spark, data_dir, "silver_panel"))


def compute_cagr(silver: DataFrame) -> DataFrame:
    """Compute the compound annual growth rate from first to last value for each municipality with two or more years."""
    endpoints = (
        filter_valid_observations(silver)
        .groupBy("municipio")
        .agg(
            count("*").cast("int").alias("observations"),
            F.min("ano").alias("first_year"),
            F.max("ano").alias("last_year"),
            min_by("pib", "ano").alias("first_pib"),
            max_by("pib", "ano").alias("last_pib"),
        )
    )
    elapsed_years = years_between(col("first_year"), col("last_year"))
    cagr = annual_percent_change(col("last_pib"), col("first_pib"), elapsed_years)
    return endpoints.where(col("observations") > 1).withColumn(
        "annual_growth_percent", cagr
    )


def compound_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each municipality's compound annual growth rate over its whole series."""
    return compute_cagr(load(spark, data_dir, "silver_panel"))


def compute_like_for_like_growth(silver: DataFrame) -> DataFrame:
    """Decompose year-over-year growth into contributions from continuing, entering and departing municipalities.

    The three ``_points`` columns sum to the total's percent growth. Years with no continuing municipality are dropped.
    """
    year = col("ano")
    pib = col("pib")
    base = col("base")
    with_adjacent = filter_valid_observations(silver).withColumns(
        {"base": previous_year_value("pib"), "after": next_year_value("pib")}
    )
    departure_year = when(col("after").isNull(), try_add(year, lit(1)))
    departure_row = struct(
        departure_year.alias("ano"),
        lit(None).cast("double").alias("pib"),
        pib.alias("base"),
    )
    yoy_pairs = with_adjacent.select(
        inline(array(struct(year, pib, base), departure_row))
    )

    def to_percentage_points(change: Column) -> Column:
        return try_divide(sum_or_zero(change), F.sum(base)) * 100

    is_continuing = pib.isNotNull() & base.isNotNull()
    yearly_growth = yoy_pairs.groupBy(year).agg(
        count_if(is_continuing).alias("continuing"),
        count_if(base.isNull()).alias("entered"),
        count_if(pib.isNull()).alias("departed"),
        percent_change(
            F.sum(when(is_continuing, pib)), F.sum(when(is_continuing, base))
        ).alias("like_for_like_percent"),
        to_percentage_points(pib - base).alias("continuing_points"),
        to_percentage_points(when(base.isNull(), pib)).alias("entry_points"),
        to_percentage_points(when(pib.isNull(), -base)).alias("departure_points"),
    )
    return yearly_growth.where(col("continuing") > 0)


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report national growth excluding the effect of changes in reporting coverage."""
    return compute_like_for_like_growth(load(spark, data_dir, "silver_panel"))


def deflate(silver: DataFrame, prices: DataFrame) -> DataFrame:
    """Convert output to the index's base-year prices and compute annualized growth since the previous observation.

    Years without a valid price level are dropped first, so they count as gaps.
    """
    price_level = col("price_level")
    with_prices = join_summary(
        filter_valid_observations(silver),
        prices.where(is_finite(price_level) & (price_level > 0)),
        "ano",
        spread="municipio",
    )
    deflated = with_prices.select(
        *KEY, (col("pib") * 100 / price_level).alias("real_pib")
    )
    previous_year = lag("ano").over(series_window())
    previous_pib = lag("real_pib").over(series_window())
    growth = annual_percent_change(
        col("real_pib"), previous_pib, years_between(previous_year, col("ano"))
    )
    return deflated.withColumns(
        {"previous_year": previous_year, "real_growth_percent": growth}
    )


def real_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver panel at constant prices, with growth net of inflation."""
    return deflate(
        load(spark, data_dir, "silver_panel"), load(spark, data_dir, "price_levels")
    )


def add_moving_average(silver: DataFrame, years: int = 3) -> DataFrame:
    """Add the trailing mean over ``years`` calendar years, ignoring missing years, and the running maximum."""
    trailing_window = year_range_window(1 - years, 0)
    smoothed = filter_valid_observations(silver).withColumns(
        {
            "years_averaged": count("*").over(trailing_window).cast("int"),
            "average_pib": avg("pib").over(trailing_window),
            "peak_pib": F.max("pib").over(
                year_range_window(Window.unboundedPreceding, 0)
            ),
        }
    )
    return smoothed.withColumn("share_of_peak", try_divide("pib", "peak_pib"))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report three-year moving averages, which smooth harvest volatility, and output as a share of the running peak."""
    return add_moving_average(load(spark, data_dir, "silver_panel"))


def find_decline_spells(silver: DataFrame, min_years: int = 2) -> DataFrame:
    """Find streaks of at least ``min_years`` consecutive annual declines, and the year output recovered to its peak.

    An unchanged value or a missing year ends a streak.
    """
    history = collect_list(struct("ano", "pib")).over(
        series_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    is_decline = coalesce(col("pib") < previous_year_value("pib"), lit(False))
    flagged = filter_valid_observations(silver).withColumns(
        {"fell": is_decline, "history": history}
    )
    with_peak = flagged.withColumns(
        {
            "peak": last(
                when(~col("fell"), struct("ano", "pib")), ignorenulls=True
            ).over(series_window()),
            "falls_further": lead("fell", 1, False).over(series_window()),
        }
    )
    year, peak_pib = col("ano"), col("peak.pib")
    troughs = with_peak.where(
        ~col("falls_further") & (years_between(col("peak.ano"), year) >= min_years)
    )
    recoveries = F.filter(
        "history", lambda obs: (obs["ano"] > year) & (obs["pib"] >= peak_pib)
    )
    return troughs.select(
        "municipio",
        (col("peak.ano") + 1).alias("first_year"),
        year.alias("last_year"),
        peak_pib.alias("peak_pib"),
        col("pib").alias("trough_pib"),
        (try_divide(peak_pib - col("pib"), peak_pib) * 100).alias("loss_percent"),
        array_min(recoveries["ano"]).alias("recovery_year"),
    )


def decline_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods in which a municipality's output declined for multiple consecutive years."""
    return find_decline_spells(load(spark, data_dir, "silver_panel"))


def find_spikes(silver: DataFrame, factor: float = 4.0) -> DataFrame:
    """Find positive values that are above both adjacent years, or below both, by a ratio greater than ``factor``.

    ``expected_pib`` is the geometric mean of those two years. A permanent level shift, e.g. after a municipality
    splits, differs from only one of them and is not reported.
    """
    pib = col("pib")
    previous_pib = col("pib_before")
    next_pib = col("pib_after")
    with_adjacent = filter_positive_observations(silver).select(
        *KEY,
        pib,
        previous_year_value("pib").alias("pib_before"),
        next_year_value("pib").alias("pib_after"),
    )
    is_spike = pib > factor * greatest(previous_pib, next_pib)
    is_dip = pib * factor < least(previous_pib, next_pib)
    return (
        with_adjacent.dropna()
        .where(is_spike | is_dip)
        .withColumn("expected_pib", sqrt(previous_pib) * sqrt(next_pib))
    )


def isolated_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report single-year outliers, e.g. from a misplaced decimal point, with a suggested replacement value."""
    return find_spikes(load(spark, data_dir, "silver_panel"))
