"""Incrementally update the silver and growth tables from daily loads of raw rows.

Rows can arrive arbitrarily late, so a streaming aggregation would have to keep the whole panel in state forever.
Instead, the stored tables are the only state, and each micro-batch appends a delta to them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from panelmill.accounts import BRONZE_FARM_OUTPUT, FARM_OUTPUT, GROWTH_MEASURES, KEY
from panelmill.operators.cleanse import filter_non_negative, typed_columns
from panelmill.plans.gold import entity_table, growth_table
from panelmill.sources.batched import BatchedTable, make_upsert_merge
from panelmill.sources.files import join_path
from panelmill.sources.lake import load
from panelmill.streaming.inbox import Inbox, replay

ACCOUNTS_SCHEMA = (
    "row_id bigint, ano string, uf string, municipio_id bigint, nome_do_municipio string, vab_agropecuaria string, "
    "vab_industria string, vab_servicos string, vab_administracao string, impostos string, pib_total string, "
    "nota string, loaded_at timestamp_ntz"
)


def _aggregate_by_key(df: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("pib", "source_rows")]
    return df.groupBy(KEY).agg(
        *sum_exprs, F.max("last_loaded_at").alias("last_loaded_at")
    )


def _aggregate_batch(batch_df: DataFrame) -> DataFrame:
    typed_df = batch_df.select(
        *typed_columns(BRONZE_FARM_OUTPUT), col("loaded_at").alias("last_loaded_at")
    )
    return _aggregate_by_key(
        filter_non_negative(typed_df, "pib").withColumn("source_rows", lit(1))
    )


def live_silver(spark: SparkSession, folder: str) -> BatchedTable:
    """Return the silver table that this module's streaming queries maintain in ``folder``."""

    def merge_deltas(base_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        return _aggregate_by_key(base_df.unionByName(deltas_df.drop("batch_id")))

    schema = "municipio string, ano int, pib double, source_rows bigint, last_loaded_at timestamp_ntz"
    return BatchedTable(spark, join_path(folder, "silver"), schema, merge_deltas)


def live_growth(spark: SparkSession, folder: str) -> BatchedTable:
    """Return the growth table that `follow_growth` maintains in ``folder``."""
    schema = f"municipio string, ano int, {GROWTH_MEASURES}"
    return BatchedTable(
        spark,
        join_path(folder, FARM_OUTPUT.growth_table),
        schema,
        make_upsert_merge(KEY),
    )


def _replay_loads(
    spark: SparkSession, data_dir: str, start_query: Callable[..., StreamingQuery]
) -> str:
    bronze = load(spark, data_dir, "bronze_accounts").select(
        *BRONZE_FARM_OUTPUT.sources, "loaded_at"
    )
    return replay(bronze, "loaded_at", start_query)


def follow_silver(spark: SparkSession, inbox: Inbox, folder: str) -> StreamingQuery:
    """Start a query that aggregates all ingested rows into `live_silver`. Each batch writes only its own sums."""
    silver = live_silver(spark, folder)
    accounts = inbox.read(spark, ACCOUNTS_SCHEMA)
    return inbox.start(
        accounts,
        "append",
        lambda batch_df, batch_id: silver.add(_aggregate_batch(batch_df), batch_id),
    )


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily loads of the accounts through `follow_silver`, and return the stored panel."""
    return live_silver(spark, _replay_loads(spark, data_dir, follow_silver)).read()


def follow_growth(spark: SparkSession, inbox: Inbox, folder: str) -> StreamingQuery:
    """Start a query that incrementally updates `live_silver` and `live_growth`.

    A late row affects only its own year and the next reported year for the same municipality name, so only the names
    in a batch are recomputed and upserted. Raw rows never remove a year, so growth rows never need to be deleted.
    """
    silver = live_silver(spark, folder)
    growth = live_growth(spark, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_names = silver.add(_aggregate_batch(batch_df), batch_id).select(
            "municipio"
        )
        totals = entity_table(
            silver.read(among=changed_names), FARM_OUTPUT, unique=True
        )
        growth.add(growth_table(totals, FARM_OUTPUT), batch_id)

    return inbox.start(inbox.read(spark, ACCOUNTS_SCHEMA), "append", write_batch)


def stream_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily loads of the accounts through `follow_growth`, and return the stored growth table."""
    return live_growth(spark, _replay_loads(spark, data_dir, follow_growth)).read()
