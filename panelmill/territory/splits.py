"""Build time series that stay comparable across municipality splits."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    lag,
    lit,
    log,
    struct,
)

from panelmill.accounts import (
    FARM_OUTPUT,
    pool_unregistered,
    filter_registered,
    sum_valid_amounts,
)
from panelmill.operators.graph import connected_components
from panelmill.operators.growth import with_growth
from panelmill.operators.joins import HotKeys, join_skewed
from panelmill.reports.regions import get_latest_population_counts
from panelmill.sources.lake import load
from panelmill.sources.scratch import materialize

INPUTS = ("bronze_accounts", "municipalities", "territory_splits")


def compute_comparable_area_growth(
    bronze: DataFrame, municipalities: DataFrame, splits: DataFrame
) -> DataFrame:
    """Compute farm output and its growth for areas whose outer border never changed.

    An area is a connected component of registered municipalities linked by splits, directly or transitively. It is
    identified by its smallest municipality id.
    """
    nodes = municipalities.select(col("municipio_id").alias("node"))
    members = connected_components(
        nodes, splits.select("child_id", "parent_id").toDF("node", "neighbour")
    )
    areas = members.groupBy("component").agg(
        F.min("node").alias("area_id"), F.count("*").alias("members")
    )
    output = sum_valid_amounts(bronze, {"pib": "vab_agropecuaria"}).withColumnRenamed(
        "municipio_id", "node"
    )
    totals = (
        output.join(members, "node")
        .groupBy("component", "ano")
        .agg(F.sum("pib").alias("pib"))
    )
    growth = with_growth(
        totals, "component", "ano", "pib", FARM_OUTPUT.previous, FARM_OUTPUT.growth
    )
    return growth.join(areas, "component").select(
        "area_id", "ano", "members", "pib", FARM_OUTPUT.previous, FARM_OUTPUT.growth
    )


def comparable_area_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growth on constant borders, so that a split doesn't appear as a drop in output."""
    return compute_comparable_area_growth(
        *[load(spark, data_dir, name) for name in INPUTS]
    )


def _first_count_since_split(counts_col: str) -> Column:
    return array_min(
        F.filter(counts_col, lambda count: count["ano"] >= col("split_year"))
    )["residents"]


def _enrich_split_members(
    endpoints: DataFrame,
    municipalities: DataFrame,
    population: DataFrame,
    reported_df: DataFrame,
) -> DataFrame:
    """Return each registered split member with its number of ``parents``, population ``counts`` and ``first_year``."""
    members = filter_registered(
        endpoints.groupBy("municipio_id").agg(count_if("is_child").alias("parents")),
        municipalities,
    )
    counts = get_latest_population_counts(population).select(
        "municipio_id", struct("ano", "residents").alias("count")
    )
    records = counts.unionByName(
        reported_df.select("municipio_id", "ano"), allowMissingColumns=True
    )
    return materialize(
        members.join(records, "municipio_id", "left")
        .groupBy("municipio_id", "parents")
        .agg(collect_list("count").alias("counts"), F.min("ano").alias("first_year"))
    )


def _compute_split_weights(
    splits: DataFrame,
    municipalities: DataFrame,
    population: DataFrame,
    reported_df: DataFrame,
) -> DataFrame:
    """Return each registered parent-child pair with its ``weight``, the ratio of ceded to retained population."""
    grouped_splits = splits.where(col("child_id") != col("parent_id")).groupBy(
        "child_id", "parent_id"
    )
    edges = materialize(grouped_splits.agg(F.min("split_year").alias("split_year")))
    endpoints = edges.withColumn(
        "municipio_id", explode(array("child_id", "parent_id"))
    )
    is_child = col("municipio_id") == col("child_id")
    members = _enrich_split_members(
        endpoints.withColumn("is_child", is_child),
        municipalities,
        population,
        reported_df,
    )
    children = members.withColumnsRenamed(
        {"municipio_id": "child_id", "counts": "child_counts"}
    )
    parents = members.select(
        col("municipio_id").alias("parent_id"), col("counts").alias("parent_counts")
    )

    hot_keys = HotKeys.of(endpoints, "municipio_id")
    with_child_df = hot_keys.join(edges, children, "child_id", spread="parent_id")
    enriched_df = hot_keys.join(with_child_df, parents, "parent_id", spread="child_id")
    dated_df = enriched_df.withColumn(
        "split_year", coalesce("split_year", "first_year")
    ).dropna(subset="split_year")

    ceded_population = _first_count_since_split("child_counts") / col("parents")
    weight = (ceded_population / _first_count_since_split("parent_counts")).alias(
        "weight"
    )
    weights = materialize(
        dated_df.select("parent_id", "child_id", "split_year", weight)
    )
    default_weight = weights.agg(exp(avg(log("weight")))).first()[0] or 1.0
    return weights.fillna(default_weight, "weight")


def _compute_successor_shares(weights: DataFrame) -> DataFrame:
    """Compute the ``share`` of each successor (``heir``) per parent and split year, including the parent itself."""
    split_key = ["parent_id", "split_year"]
    parent_window = Window.partitionBy("parent_id").orderBy("split_year")
    split_totals = weights.groupBy(split_key).agg((1 + F.sum("weight")).alias("whole"))
    split_totals = split_totals.withColumn(
        "previous_split", lag("split_year").over(parent_window)
    )
    successors = weights.withColumnRenamed("child_id", "heir").unionByName(
        split_totals.select(
            *split_key, col("parent_id").alias("heir"), lit(1.0).alias("weight")
        )
    )
    share = (col("weight") / col("whole")).alias("share")
    joined_df = join_skewed(successors, split_totals, split_key, spread="heir")
    return materialize(joined_df.select(*split_key, "previous_split", "heir", share))


def _allocate_to_successors(reported_df: DataFrame, shares: DataFrame) -> DataFrame:
    """Allocate each amount to successor municipalities, one split per iteration, until it reflects current borders.

    ``as_of`` is the year whose borders an amount reflects. It rises each iteration, so even cyclic splits terminate.
    """
    by_parent = shares.groupBy(col("parent_id").alias("municipio_id"))
    last_splits = materialize(by_parent.agg(F.max("split_year").alias("last_split")))
    as_of = col("as_of")
    has_later_split = coalesce(as_of < col("last_split"), lit(False))
    is_next_split = (as_of < col("split_year")) & coalesce(
        as_of >= col("previous_split"), lit(True)
    )
    hot_keys = HotKeys.of(shares, "parent_id")

    amounts = reported_df.withColumn("as_of", col("ano"))
    resolved_dfs = []
    while True:
        amounts = materialize(amounts.join(last_splits, "municipio_id", "left"))
        resolved_dfs.append(
            amounts.where(~has_later_split).select("municipio_id", "ano", "pib")
        )
        pending_df = amounts.where(has_later_split).withColumnRenamed(
            "municipio_id", "parent_id"
        )
        if pending_df.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs)
        amounts = (
            hot_keys.join(shares, pending_df, "parent_id", spread="heir")
            .where(is_next_split)
            .groupBy(
                col("heir").alias("municipio_id"),
                "ano",
                col("split_year").alias("as_of"),
            )
            .agg(F.sum(col("pib") * col("share")).alias("pib"))
        )


def restate_on_current_borders(
    bronze: DataFrame,
    municipalities: DataFrame,
    splits: DataFrame,
    population: DataFrame,
) -> DataFrame:
    """Return farm output per id and year as ``reported_pib`` (null if unreported) and ``restated_pib``.

    Pre-split output is allocated between a parent and its children by population, using the first count in or after
    the split year. A child's population is attributed equally to its parents. If a count is missing, the weight is
    imputed with the geometric mean of all other splits. A missing split year defaults to the child's first reporting
    year. Null and unregistered ids are grouped under a null id, so both columns have the same yearly totals.
    """
    reported_df = materialize(
        pool_unregistered(
            sum_valid_amounts(bronze, {"pib": "vab_agropecuaria"}), municipalities
        )
    )
    shares = _compute_successor_shares(
        _compute_split_weights(splits, municipalities, population, reported_df)
    )
    successors = shares.select(col("heir").alias("municipio_id")).distinct()
    affected_df, unaffected_df = (
        reported_df.join(successors, "municipio_id", how)
        for how in ("left_semi", "left_anti")
    )
    restated_df = (
        _allocate_to_successors(affected_df, shares)
        .unionByName(
            affected_df.withColumnRenamed("pib", "reported_pib"),
            allowMissingColumns=True,
        )
        .groupBy("municipio_id", "ano")
        .agg(
            F.sum("reported_pib").alias("reported_pib"),
            F.sum("pib").alias("restated_pib"),
        )
    )
    passthrough_cols = [
        col("pib").alias(name) for name in ("reported_pib", "restated_pib")
    ]
    return restated_df.unionByName(
        unaffected_df.select("municipio_id", "ano", *passthrough_cols)
    )


def current_border_backcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backcast farm output onto current borders, estimating a history for recently created municipalities."""
    return restate_on_current_borders(
        *[load(spark, data_dir, name) for name in (*INPUTS, "population_counts")]
    )
