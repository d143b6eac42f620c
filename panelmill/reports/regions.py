"""Reports by official id and area. Geography comes from the municipality registry, never the raw state or name."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    get,
    greatest,
    grouping_id,
    lit,
    log,
    max_by,
    struct,
    try_divide,
    when,
)

from panelmill.accounts import filter_registered, sum_valid_amounts
from panelmill.operators.joins import is_auto_broadcastable, join_summary
from panelmill.operators.ranking import RANK, top_n_per_period
from panelmill.sources.lake import load
from panelmill.sources.scratch import materialize

AREA_LEVELS = ["microregion", "state", "region", "country"]


def _microregion_totals(
    bronze: DataFrame, municipalities: DataFrame, states: DataFrame
) -> DataFrame:
    """Sum farm output and count registered ids per year and microregion. Join the region last to avoid shuffling it."""
    registry = municipalities.select("municipio_id", "uf", "microregion_id")
    # A small registry is broadcast, so the join has no shuffle to share with the aggregation.
    sums = sum_valid_amounts(
        bronze, {"pib": "vab_agropecuaria"}, by_id=not is_auto_broadcastable(registry)
    )
    farm_output = sums.join(registry, "municipio_id", "left")
    totals = farm_output.groupBy("uf", "microregion_id", "ano").agg(
        F.sum("pib").alias("pib"), F.count("uf").alias("municipality_count")
    )
    regions = (
        states.dropna(subset="uf")
        .groupBy("uf", "regiao")
        .agg(F.count("*").alias("listings"))
    )
    with_region = join_summary(
        totals, regions, "uf", spread="microregion_id", how="left"
    )
    # Duplicate state rows multiply the totals, as duplicate municipalities do, without duplicating microregion rows.
    multiplier = coalesce("listings", lit(1))
    return with_region.withColumns(
        {name: col(name) * multiplier for name in ("pib", "municipality_count")}
    ).drop("listings")


def roll_up_by_area(
    bronze: DataFrame, municipalities: DataFrame, states: DataFrame
) -> DataFrame:
    """Roll up yearly farm output to each of the `AREA_LEVELS`.

    Output with no matching area is grouped under null keys, so every level sums to the national total.
    """
    microregions = materialize(_microregion_totals(bronze, municipalities, states))

    area_cols = ["regiao", "uf", "microregion_id"]
    grouped = microregions.groupingSets(
        [["ano", *area_cols[:depth]] for depth in range(len(area_cols))],
        "ano",
        *area_cols,
    )
    higher_levels = materialize(
        grouped.agg(
            get(lit(AREA_LEVELS), bit_count(grouping_id())).alias("area_level"),
            F.sum("pib").alias("pib"),
            F.sum("municipality_count").alias("municipality_count"),
        )
    )
    all_levels = microregions.withColumn("area_level", lit("microregion")).unionByName(
        higher_levels
    )
    country_totals = higher_levels.where(col("area_level") == "country").select(
        "ano", col("pib").alias("country_pib")
    )
    share = try_divide("pib", "country_pib").alias("share_of_country")
    with_country_total = join_summary(
        all_levels, country_totals, "ano", spread=area_cols
    )
    return with_country_total.select(
        "area_level", "ano", *area_cols, "pib", "municipality_count", share
    )


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report farm output at the microregion, state, region and country levels in one table."""
    return roll_up_by_area(
        *[
            load(spark, data_dir, name)
            for name in ("bronze_accounts", "municipalities", "federal_states")
        ]
    )


def find_top_producers_by_state(
    bronze: DataFrame, municipalities: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` farm producers per state and year with their share of state output, breaking ties by id."""
    farm_output = filter_registered(
        sum_valid_amounts(bronze, {"pib": "vab_agropecuaria"}),
        municipalities,
        "uf",
        "nome",
    )
    state_totals = farm_output.groupBy("uf", "ano").agg(F.sum("pib").alias("state_pib"))
    top_producers = top_n_per_period(
        farm_output, "municipio_id", ["uf", "ano"], "pib", n
    )
    return top_producers.join(state_totals, ["uf", "ano"]).select(
        "uf",
        "ano",
        RANK,
        "municipio_id",
        "nome",
        "pib",
        try_divide("pib", "state_pib").alias("share_of_state"),
    )


def top_municipalities_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's top ten municipalities, using the official id to disambiguate duplicate names."""
    return find_top_producers_by_state(
        load(spark, data_dir, "bronze_accounts"),
        load(spark, data_dir, "municipalities"),
    )


def get_latest_population_counts(population: DataFrame) -> DataFrame:
    """Return the most recently published positive count per id and year, breaking ties by the highest count."""
    latest = F.max(struct("published_on", "residents"))["residents"]
    return (
        population.where(col("residents") > 0)
        .groupBy("municipio_id", "ano")
        .agg(latest.alias("residents"))
    )


def compute_gdp_per_capita(bronze: DataFrame, population: DataFrame) -> DataFrame:
    """Compute GDP and GDP per capita by id and year, using the latest population as of that year (null if none).

    Population counts are unioned with the accounts and forward-filled per id, which avoids a range join.
    """
    gdp = sum_valid_amounts(
        bronze.where(col("municipio_id").isNotNull()), {"gdp": "pib_total"}
    )
    timeline = gdp.unionByName(
        get_latest_population_counts(population), allowMissingColumns=True
    )
    as_of_window = Window.partitionBy("municipio_id").orderBy("ano")
    population_year = when(col("residents").isNotNull(), col("ano"))
    forward_filled = timeline.select(
        *gdp.columns,
        F.max(population_year).over(as_of_window).alias("population_year"),
        max_by("residents", population_year).over(as_of_window).alias("residents"),
    )
    return forward_filled.dropna(subset="gdp").withColumn(
        "gdp_per_capita", col("gdp") * 1000 / col("residents")
    )


def gdp_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total GDP per capita, in currency units rather than thousands."""
    return compute_gdp_per_capita(
        load(spark, data_dir, "bronze_accounts"),
        load(spark, data_dir, "population_counts"),
    )


def _round_index(value: Column) -> Column:
    """Clamp at 0 and round to ten decimals, since floating-point error can make a true 0 slightly negative."""
    return F.round(greatest(value, lit(0.0)), 10)


def decompose_inequality(bronze: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute the yearly Theil index of positive municipal GDP and its between-state and within-state components.

    Factoring the mean out of the logarithm reduces the index to plain sums, so it can be computed in one pass.
    """
    gdp, count = col("gdp"), col("count")
    municipal_gdp = filter_registered(
        sum_valid_amounts(bronze, {"gdp": "pib_total"}).where(gdp > 0),
        municipalities,
        "uf",
    )
    state_totals = municipal_gdp.groupBy("ano", "uf").agg(
        F.count("*").alias("count"),
        F.sum(gdp).alias("gdp"),
        F.sum(gdp * log(gdp)).alias("weighted_logs"),
    )
    log_mean = log(F.sum(gdp) / F.sum(count))
    theil_total = F.sum("weighted_logs") / F.sum(gdp) - log_mean
    theil_between = F.sum(gdp * log(gdp / count)) / F.sum(gdp) - log_mean
    return state_totals.groupBy("ano").agg(
        F.sum(count).alias("municipality_count"),
        _round_index(theil_total).alias("theil_total"),
        _round_index(theil_between).alias("theil_between"),
        _round_index(theil_total - theil_between).alias("theil_within"),
    )


def inequality_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inequality among municipalities, split into between-state and within-state components."""
    return decompose_inequality(
        load(spark, data_dir, "bronze_accounts"),
        load(spark, data_dir, "municipalities"),
    )
