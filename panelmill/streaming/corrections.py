"""Streaming jobs that update tables from the revision feed, which has late, out-of-order and duplicate records.

There is no watermark, because a revision or its duplicate may arrive at any time. The latest revision per key stays
in state, including deletes as tombstones, so an old upsert that arrives after a newer delete cannot restore the key.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    floor,
    lit,
    max_by,
)
from pyspark.sql.streaming import StreamingQuery

from panelmill.accounts import FARM_OUTPUT, KEY, filter_valid_observations
from panelmill.functions.numbers import percent_change
from panelmill.operators.joins import join_null_safe, join_skewed, join_summary
from panelmill.operators.shortlist import (
    update_shortlist,
    build_shortlist,
    find_exhausted_periods,
    get_shortlisted_rows,
)
from panelmill.plans.gold import entity_table, top_table
from panelmill.revisions.feed import revise, sets_figure, winning_revisions, withdraws
from panelmill.sources.batched import BatchedTable, make_upsert_merge
from panelmill.sources.files import join_path
from panelmill.sources.lake import load, parquet_overwrite, read_parquet
from panelmill.sources.partitioned import PartitionedTable
from panelmill.sources.scratch import interim_tables, materialize
from panelmill.streaming.inbox import Inbox, replay

REVISIONS_SCHEMA = (
    "revision_id bigint, municipio string, ano int, change_kind string, pib double, "
    "published_at timestamp_ntz, received_at timestamp_ntz, nota string"
)
LATE_AFTER_SECONDS = 24 * 60 * 60
RUNNERS_UP = 200


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    follow: Callable[..., StreamingQuery],
    *table_names: str
) -> str:
    tables = [load(spark, data_dir, name) for name in table_names]
    return replay(
        load(spark, data_dir, "panel_revisions").drop("nota"),
        "received_at",
        follow,
        *tables
    )


def get_live_panel(spark: SparkSession, folder: str) -> BatchedTable:
    """Return the revised silver table maintained by `follow_totals`. ``revision_id`` is null on unrevised rows."""
    schema = "municipio string, ano int, pib double, revision_id bigint"
    return BatchedTable(
        spark,
        join_path(folder, "revised_silver"),
        schema,
        make_upsert_merge(KEY, removed=withdraws()),
    )


def live_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the national totals that `follow_totals` maintains in ``folder``."""
    return read_parquet(spark, join_path(folder, FARM_OUTPUT.period_table))


def _compute_yearly_totals(panel: DataFrame) -> DataFrame:
    return panel.groupBy("ano").agg(
        count("*").alias("row_count"),
        count("revision_id").alias("revised_rows"),
        F.sum("pib").alias(FARM_OUTPUT.period_total),
    )


def follow_totals(
    spark: SparkSession, inbox: Inbox, folder: str, silver: DataFrame
) -> StreamingQuery:
    """Start a stream that merges each batch into a copy of ``silver`` (`get_live_panel`) and refreshes `live_totals`.

    A batch writes only the keys whose latest revision changed. Recomputing the totals takes a full scan of the copy
    but, unlike applying deltas, accumulates no rounding errors and recovers when an infinite value is deleted.
    """
    panel = get_live_panel(spark, folder)
    panel.initialize(silver.select(*KEY, "pib"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        panel.add(batch_df.select(*KEY, "pib", "revision_id"), batch_id)
        parquet_overwrite(
            _compute_yearly_totals(panel.read()),
            join_path(folder, FARM_OUTPUT.period_table),
        )

    return inbox.start(
        winning_revisions(inbox.read(spark, REVISIONS_SCHEMA)), "update", process_batch
    )


def stream_revised_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the revision feed through `follow_totals`, and return the stored totals."""
    return live_totals(
        spark, _replay_feed(spark, data_dir, follow_totals, "silver_panel")
    )


def live_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the yearly top-N table that `follow_leaders` maintains in ``folder``."""
    return read_parquet(spark, join_path(folder, FARM_OUTPUT.top_table))


def follow_leaders(
    spark: SparkSession, inbox: Inbox, folder: str, silver: DataFrame, n: int = 10
) -> StreamingQuery:
    """Start a stream that incrementally maintains `live_leaders`, the yearly top ``n`` of the revised ``silver``.

    When a top entry is revised down or deleted, the next candidate is promoted from a shortlist, so cost scales with
    batch size. Silver and earlier batches are read only for the first batch, or when a year's shortlist is exhausted.
    """
    spec, shortlist_size = FARM_OUTPUT, n + RUNNERS_UP
    schema = "municipio string, ano int, pib double, batch_id bigint"
    changelog = PartitionedTable(
        spark,
        join_path(folder, "winners_by_batch"),
        schema,
        [*KEY, "batch_id"],
        "batch_id",
    )

    def get_shortlist_path(batch_id: int) -> str:
        # Batches alternate between two folders, so a replayed batch can still read the previous batch's shortlist.
        return join_path(folder, "shortlist", str(batch_id % 2))

    def build_revised_panel() -> DataFrame:
        return revise(
            silver,
            changelog.read().groupBy(KEY).agg(max_by("pib", "batch_id").alias("pib")),
        )

    def write_shortlist(batch_id: int) -> DataFrame:
        path = get_shortlist_path(batch_id)
        if batch_id == 0:
            return parquet_overwrite(
                build_shortlist(build_revised_panel(), spec, shortlist_size), path
            )
        previous_df = read_parquet(spark, get_shortlist_path(batch_id - 1))
        updated_df = update_shortlist(
            previous_df, changelog.read([batch_id]), withdraws(), spec, shortlist_size
        )
        written_df = parquet_overwrite(updated_df, path)
        exhausted_years = find_exhausted_periods(written_df, spec, n)
        if exhausted_years.isEmpty():
            return written_df
        exhausted_years = materialize(exhausted_years)
        rebuilt_df = build_shortlist(
            join_summary(
                build_revised_panel(), exhausted_years, "ano", spread="municipio"
            ),
            spec,
            shortlist_size,
        )
        return parquet_overwrite(
            join_null_safe(updated_df, exhausted_years, "ano", "left_anti").unionByName(
                rebuilt_df
            ),
            path,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changelog.replace(batch_df.withColumn("batch_id", lit(batch_id)), [batch_id])
        totals = entity_table(
            get_shortlisted_rows(write_shortlist(batch_id), spec), spec, unique=True
        )
        parquet_overwrite(top_table(totals, spec, n), join_path(folder, spec.top_table))

    return inbox.start(
        winning_revisions(inbox.read(spark, REVISIONS_SCHEMA)), "update", process_batch
    )


def stream_top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the revision feed through `follow_leaders`, and return the stored top ten for each year."""
    return live_leaders(
        spark, _replay_feed(spark, data_dir, follow_leaders, "silver_panel")
    )


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream in update mode, emitting each distinct row only in the first batch that contains it.

    Unlike ``dropDuplicates``, an aggregation combines heavily duplicated rows map-side, before the shuffle. In a
    stream, ``current_timestamp`` is the batch timestamp, which stays the same when the batch is replayed.
    """
    grouped = stream.withColumn("batch_time", current_timestamp()).groupBy(
        stream.columns
    )
    return (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def live_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Read the revision counts that `follow_activity` maintains in ``folder``."""
    return read_parquet(spark, join_path(folder, "activity"))


def follow_activity(spark: SparkSession, inbox: Inbox, folder: str) -> StreamingQuery:
    """Start a stream that maintains `live_activity`: revision counts and delays per publication date and change kind.

    Every revision is counted once, valid or not, so the deduplication state retains all revisions seen. Each batch's
    partial aggregates are written to their own partition, then rolled up into the final table.
    """
    group_keys = ["published_on", "change_kind"]
    schema = "published_on date, change_kind string, revisions bigint, late bigint, delay bigint, batch_id bigint"
    partial_aggs = PartitionedTable(
        spark,
        join_path(folder, "activity_by_batch"),
        schema,
        [*group_keys, "batch_id"],
        "batch_id",
    )

    def process_batch(revisions: DataFrame, batch_id: int) -> None:
        batch_aggs = revisions.groupBy(group_keys).agg(
            count("*").alias("revisions"),
            count_if(col("delay") > LATE_AFTER_SECONDS).alias("late"),
            F.max(floor("delay").cast("bigint")).alias("delay"),
        )
        partial_aggs.replace(
            batch_aggs.withColumn("batch_id", lit(batch_id)), [batch_id]
        )
        activity = (
            partial_aggs.read()
            .groupBy(group_keys)
            .agg(
                F.sum("revisions").alias("revisions"),
                F.sum("late").alias("late_revisions"),
                F.max("delay").alias("max_delay_seconds"),
            )
        )
        parquet_overwrite(activity, join_path(folder, "activity"))

    delay = (col("received_at") - col("published_at")).cast("decimal(20,6)")
    revision_events = inbox.read(spark, REVISIONS_SCHEMA).select(
        "revision_id",
        col("published_at").cast("date").alias("published_on"),
        "change_kind",
        delay.alias("delay"),
    )
    return inbox.start(_deduplicate_stream(revision_events), "update", process_batch)


def stream_revision_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the revision feed through `follow_activity`, and return the stored counts."""
    return live_activity(spark, _replay_feed(spark, data_dir, follow_activity))


def find_alerts(revisions: DataFrame, silver: DataFrame, share: float) -> DataFrame:
    """Return the distinct upserts that differ from the silver value by more than the fraction ``share`` of that value.

    Silver is first semi-joined to the revised keys. If ``revisions`` is small and materialized, Spark broadcasts the
    keys and avoids shuffling silver.
    """
    upserts = (
        revisions.where(sets_figure())
        .select("revision_id", *KEY, col("pib").alias("revised_pib"))
        .distinct()
    )
    stored_pib = col("stored_pib")
    revised_pib = col("revised_pib")
    affected_df = filter_valid_observations(silver).join(
        revisions.select(KEY).distinct(), KEY, "left_semi"
    )
    baseline_df = affected_df.withColumnRenamed("pib", "stored_pib")
    joined_df = join_skewed(upserts, baseline_df, KEY, spread="revision_id")
    return joined_df.where(F.abs(revised_pib - stored_pib) > share * stored_pib).select(
        "revision_id",
        *KEY,
        stored_pib,
        revised_pib,
        percent_change(revised_pib, stored_pib).alias("change_percent")
    )


def raised_alerts(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the alerts table that `follow_alerts` writes in ``folder``, partitioned by ``batch_id``."""
    schema = (
        "revision_id bigint, municipio string, ano int, stored_pib double, revised_pib double, "
        "change_percent double, batch_id bigint"
    )
    return PartitionedTable(
        spark,
        join_path(folder, "alerts"),
        schema,
        ["revision_id", "batch_id"],
        "batch_id",
    )


def follow_alerts(
    spark: SparkSession,
    inbox: Inbox,
    folder: str,
    silver: DataFrame,
    share: float = 0.25,
) -> StreamingQuery:
    """Start a stream that appends each batch's new alerts to `raised_alerts`.

    Alerts are deduplicated against those already stored, so the stream is stateless. A replayed batch
    overwrites its own partition.
    """
    alerts = raised_alerts(spark, folder)

    def process_batch(revisions: DataFrame, batch_id: int) -> None:
        previous_df = alerts.read().where(col("batch_id") < batch_id)
        with interim_tables(spark) as materializer:
            new_df = find_alerts(materializer(revisions), silver, share).join(
                previous_df, "revision_id", "left_anti"
            )
            alerts.replace(new_df.withColumn("batch_id", lit(batch_id)), [batch_id])

    return inbox.start(
        inbox.read(spark, REVISIONS_SCHEMA).drop("nota"), "append", process_batch
    )


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the revision feed through `follow_alerts`, and return all alerts."""
    folder = _replay_feed(spark, data_dir, follow_alerts, "silver_panel")
    return raised_alerts(spark, folder).read().drop("batch_id")
