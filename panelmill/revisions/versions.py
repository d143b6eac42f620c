"""Panel version history by publication time, and point-in-time snapshots by arrival time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    trunc,
    when,
)

from panelmill.accounts import KEY, filter_positive_observations
from panelmill.functions.numbers import percent_change
from panelmill.operators.joins import join_summary
from panelmill.operators.ordered import number_distinct_periods, with_next_value
from panelmill.revisions.feed import (
    precedence,
    revise,
    valid_revisions,
    winning_revisions,
    withdraws,
)
from panelmill.sources.files import join_path
from panelmill.sources.lake import load, parquet_overwrite
from panelmill.sources.scratch import make_scratch_folder


def build_version_history(silver: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history in which each version is valid from its publication until the key's next revision.

    Original silver rows have a null ``valid_from``, and current versions have a null ``valid_to``. A delete closes
    a version without opening a new one.
    """
    revisions = valid_revisions(feed).withColumnRenamed("published_at", "valid_from")
    deduplicated = revisions.groupBy(*KEY, "valid_from").agg(
        max_by("pib", "revision_id").alias("pib"),
        F.max("revision_id").alias("revision_id"),
    )
    revised = with_next_value(deduplicated, KEY, "valid_from", "valid_to").where(
        ~withdraws()
    )
    originals = silver.join(
        revisions.groupBy(KEY).agg(F.min("valid_from").alias("valid_to")), KEY, "left"
    )
    versions = originals.unionByName(revised, allowMissingColumns=True)
    return versions.select(*KEY, "valid_from", "valid_to", "pib", "revision_id")


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every published version of each value with its validity interval to Parquet, and return that table."""
    versions = build_version_history(
        load(spark, data_dir, "silver_panel"), load(spark, data_dir, "panel_revisions")
    )
    return parquet_overwrite(
        versions, join_path(make_scratch_folder(spark, "history"), "versions")
    )


def get_panel_as_of(silver: DataFrame, feed: DataFrame, known_at: str) -> DataFrame:
    """Apply the revisions received up to ``known_at`` (UTC) to the panel; ``revision_id`` is null on unrevised rows."""
    received = feed.where(col("received_at") <= lit(known_at).cast("timestamp_ntz"))
    return revise(
        silver.withColumn("revision_id", lit(None).cast("bigint")),
        winning_revisions(received),
    )


def panel_as_of(
    spark: SparkSession, data_dir: str, known_at: str = "2024-07-01"
) -> DataFrame:
    """Return a point-in-time snapshot of the panel, to reproduce an old report or roll back bad revisions."""
    return get_panel_as_of(
        load(spark, data_dir, "silver_panel"),
        load(spark, data_dir, "panel_revisions"),
        known_at,
    )


def compute_totals_by_vintage(silver: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute each year's total as of the end of every month in which a valid revision arrived.

    To avoid copying the panel per month, each value gets the interval of months in which it was current. Values are
    pre-aggregated by year and interval, and only those few aggregates are exploded into months.
    """
    month = trunc(col("received_at").cast("date"), "month").alias("known_from")
    vintages = number_distinct_periods(
        valid_revisions(feed).select(month), "known_from"
    ).drop("group_size")
    events = silver.select(*KEY, "pib").unionByName(
        winning_revisions(feed, month), allowMissingColumns=True
    )

    # At most one row per key and month. The silver row's nulls sort it first and give any revision precedence over it.
    key_window = Window.partitionBy(KEY).orderBy("known_from")
    effective_values = events.select(
        "ano",
        "known_from",
        lead("known_from").over(key_window).alias("known_until"),
        F.max(precedence()).over(key_window)["pib"].alias("pib"),
    )
    intervals = (
        effective_values.where(~withdraws())
        .groupBy("ano", "known_from", "known_until")
        .agg(count("*").alias("row_count"), F.sum("pib").alias("pib"))
    )
    for bound_col, position_col in (
        ("known_from", "first"),
        ("known_until", "after_last"),
    ):
        intervals = join_summary(
            intervals,
            vintages.toDF(bound_col, position_col),
            bound_col,
            spread="ano",
            how="left",
        )
    first = coalesce("first", lit(1))
    last = coalesce(col("after_last") - 1, lit(vintages.count()))
    monthly = intervals.withColumn(
        "position", explode(when(first <= last, sequence(first, last)))
    )
    return (
        join_summary(
            monthly, vintages.toDF("vintage", "position"), "position", spread="ano"
        )
        .groupBy("vintage", "ano")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("pib").alias("pib_total_brasil"),
        )
    )


def totals_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report national totals by monthly vintage, counting late-arriving revisions only once they were received."""
    return compute_totals_by_vintage(
        load(spark, data_dir, "silver_panel"), load(spark, data_dir, "panel_revisions")
    )


def measure_revisions(silver: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare positive silver values that were updated with their latest revision, and summarize by year.

    ``net_percent`` weights the changes by size, as the total does. A mean far from 0 indicates biased original values.
    """
    latest = (
        winning_revisions(feed)
        .where(~withdraws())
        .select(*KEY, col("pib").alias("revised"))
    )
    original, revised = col("pib"), col("revised")
    change = percent_change(revised, original)
    joined = filter_positive_observations(silver).join(latest, KEY)
    return joined.groupBy("ano").agg(
        count("*").alias("revised_figures"),
        count_if(revised > original).alias("raised_figures"),
        count_if(revised < original).alias("lowered_figures"),
        avg(change).alias("mean_percent"),
        avg(F.abs(change)).alias("mean_absolute_percent"),
        percent_change(F.sum(revised), F.sum(original)).alias("net_percent"),
    )


def revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the magnitude and direction of the revisions to each year's original values."""
    return measure_revisions(
        load(spark, data_dir, "silver_panel"), load(spark, data_dir, "panel_revisions")
    )
