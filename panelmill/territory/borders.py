"""Spatial statistics and graph analyses of neighbouring municipalities."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from panelmill.accounts import SECTOR_COLUMNS, filter_registered, sum_valid_amounts
from panelmill.operators.graph import (
    connected_components,
    induced_edges,
    nearest_source,
)
from panelmill.operators.joins import join_skewed, join_summary
from panelmill.reports.sectors import aggregate_by_sector
from panelmill.sources.lake import load
from panelmill.sources.scratch import materialize

INPUTS = ("bronze_accounts", "municipalities", "borders")


def _as_edges(borders: DataFrame) -> DataFrame:
    return borders.select(
        col("municipio_id").alias("node"), col("neighbour_id").alias("neighbour")
    )


def _as_nodes(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(col("municipio_id").alias("node"), *columns)


def _compute_log_output(
    bronze: DataFrame, municipalities: DataFrame, years: Collection[int] | None = None
) -> DataFrame:
    output = sum_valid_amounts(bronze, {"pib": "vab_agropecuaria"}, years).where(
        col("pib") > 0
    )
    return materialize(
        _as_nodes(
            filter_registered(output, municipalities),
            "ano",
            log("pib").alias("log_pib"),
        )
    )


def measure_autocorrelation(
    bronze: DataFrame, municipalities: DataFrame, borders: DataFrame
) -> DataFrame:
    """Compute Moran's I of the log of positive farm output per year; null with no neighbour pairs or zero variance.

    Each municipality's yearly values are collected into one map, so borders are joined once rather than per year.
    """
    log_output = _compute_log_output(bronze, municipalities)
    yearly_stats = log_output.groupBy("ano").agg(
        count("*").alias("municipality_count"),
        avg("log_pib").alias("mean"),
        when(F.min("log_pib") < F.max("log_pib"), var_pop("log_pib")).alias("variance"),
    )
    centred_df = join_summary(
        log_output, yearly_stats.select("ano", "mean"), "ano", spread="node"
    )
    deviation_by_year = map_from_entries(
        collect_list(struct("ano", col("log_pib") - col("mean")))
    )
    pairs = induced_edges(
        _as_edges(borders), centred_df.groupBy("node").agg(deviation_by_year.alias("z"))
    )

    product = col("own_z") * try_element_at("neighbour_z", "ano")
    covariances = (
        pairs.select("neighbour_z", explode("z").alias("ano", "own_z"))
        .groupBy("ano")
        .agg(count(product).alias("pair_count"), avg(product).alias("covariance"))
    )
    return yearly_stats.join(covariances, "ano", "left").select(
        "ano",
        "municipality_count",
        coalesce("pair_count", lit(0)).alias("pair_count"),
        try_divide("covariance", "variance").alias("morans_i"),
    )


def neighbour_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly spatial autocorrelation of farm output between neighbouring municipalities."""
    return measure_autocorrelation(*[load(spark, data_dir, name) for name in INPUTS])


def find_hot_spots(
    bronze: DataFrame, municipalities: DataFrame, borders: DataFrame, year: int
) -> DataFrame:
    """Return the ``score``, mean neighbour score and cluster ``pattern`` of each producer with producing neighbours.

    The score is the z-score of log farm output. Hot and cold spots lie on the same side of the mean as their
    neighbours, and outliers on the opposite side (Anselin, "Local Indicators of Spatial Association",
    1995).
    """
    log_output = _compute_log_output(bronze, municipalities, [year])
    mean, stddev = log_output.agg(avg("log_pib"), stddev_pop("log_pib")).first()
    scores = log_output.select(
        "node", try_divide(col("log_pib") - lit(mean), lit(stddev)).alias("score")
    )
    directions = [
        ("node", "score", "neighbour_score"),
        ("neighbour", "neighbour_score", "score"),
    ]
    structs = [
        struct(*cols).cast("struct<municipio_id: bigint, score: double, other: double>")
        for cols in directions
    ]
    directed_edges = induced_edges(_as_edges(borders), scores).select(
        inline(array(*structs))
    )
    neighbour_stats = directed_edges.groupBy("municipio_id", "score").agg(
        count("*").alias("neighbours"), avg("other").alias("neighbour_score")
    )
    is_high = col("score") > 0
    lag_is_high = col("neighbour_score") > 0
    pattern = (
        when(is_high & lag_is_high, "hot spot")
        .when(is_high, "high outlier")
        .when(lag_is_high, "low outlier")
    )
    return neighbour_stats.withColumn("pattern", pattern.when(~is_high, "cold spot"))


def farm_hot_spots(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Return the hot spots, cold spots and spatial outliers of farm output for a year."""
    return find_hot_spots(*[load(spark, data_dir, name) for name in INPUTS], year)


def find_farm_belts(
    bronze: DataFrame, municipalities: DataFrame, borders: DataFrame, year: int
) -> DataFrame:
    """Assign each municipality where farming is strictly the largest sector to a belt (connected component).

    A belt is identified by its smallest municipality id. An isolated municipality forms a belt of size one.
    """
    farm_col, *other_cols = SECTOR_COLUMNS
    farm_led_df = filter_registered(
        aggregate_by_sector(bronze, [year]).where(
            col(farm_col) > greatest(*other_cols)
        ),
        municipalities,
    )
    nodes = materialize(_as_nodes(farm_led_df, farm_col))
    members = materialize(connected_components(nodes, _as_edges(borders)))
    belts = members.groupBy("component").agg(
        F.min("node").alias("belt_id"),
        count("*").alias("belt_size"),
        F.sum(farm_col).alias("belt_pib"),
    )
    return join_skewed(members, belts, "component", spread="node").select(
        col("node").alias("municipio_id"), "belt_id", "belt_size", "belt_pib"
    )


def farm_belts(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Return the contiguous belts of municipalities whose largest sector is farming."""
    return find_farm_belts(*[load(spark, data_dir, name) for name in INPUTS], year)


def assign_to_hubs(
    bronze: DataFrame,
    municipalities: DataFrame,
    borders: DataFrame,
    year: int,
    threshold: float,
) -> DataFrame:
    """Assign each registered municipality its nearest hub by ``hops``, breaking ties by id; null if none is reachable.

    A hub is a municipality whose GDP in the given year is at least the threshold.
    """
    hubs = sum_valid_amounts(bronze, {"gdp": "pib_total"}, [year]).where(
        col("gdp") >= threshold
    )
    assignments = nearest_source(
        _as_nodes(municipalities), _as_edges(borders), _as_nodes(hubs)
    )
    return assignments.select(
        col("node").alias("municipio_id"), col("source").alias("hub_id"), "hops"
    )


def nearest_hub(
    spark: SparkSession, data_dir: str, year: int = 2021, threshold: float = 2_000_000
) -> DataFrame:
    """Return each municipality's nearest economic hub, measured in border crossings."""
    return assign_to_hubs(
        *[load(spark, data_dir, name) for name in INPUTS], year, threshold
    )
