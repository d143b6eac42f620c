"""Reconciliation across layers and diffs between silver snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from panelmill.accounts import BRONZE_FARM_OUTPUT, FARM_OUTPUT, KEY
from panelmill.errors import CheckFailed
from panelmill.functions.numbers import exceeds_tolerance, sum_or_zero
from panelmill.operators.changes import pair_editions
from panelmill.operators.cleanse import build_silver
from panelmill.plans.gold import Tables, union_tables, write_gold
from panelmill.quality.rows import summarize_yearly_ingestion
from panelmill.sources.files import join_path
from panelmill.sources.lake import load, parquet_overwrite
from panelmill.sources.scratch import materialize, make_scratch_folder

# Relative tolerance for floating-point sums, which vary with summation order.
SUM_TOLERANCE = 1e-9


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, gold: Tables, top_n: int = 10
) -> DataFrame:
    """Return yearly row counts and totals per layer; raise `CheckFailed` if totals or top-N row counts don't match."""
    row_count = count("*")
    layers = {
        "bronze": summarize_yearly_ingestion(bronze),
        "silver": silver.groupBy("ano").agg(
            row_count.alias("silver_rows"), F.sum("pib").alias("silver_amount")
        ),
        "totals": gold[FARM_OUTPUT.period_table].withColumnRenamed(
            FARM_OUTPUT.period_total, "gold_amount"
        ),
        "top": gold[FARM_OUTPUT.top_table]
        .groupBy("ano")
        .agg(row_count.alias("top_rows")),
        "growth": gold[FARM_OUTPUT.growth_table]
        .groupBy("ano")
        .agg(row_count.alias("growth_rows")),
    }
    metrics = union_tables(layers, label="layer")
    aggregations = [
        sum_or_zero(name).alias(name) for name in metrics.drop("layer", "ano").columns
    ]
    report = materialize(metrics.groupBy("ano").agg(*aggregations))

    is_mismatch = (
        exceeds_tolerance(col("silver_amount"), col("kept_amount"), SUM_TOLERANCE)
        | exceeds_tolerance(col("gold_amount"), col("silver_amount"), SUM_TOLERANCE)
        | (col("top_rows") != least("silver_rows", lit(top_n)))
    )
    if mismatches := report.where(is_mismatch).take(5):
        raise CheckFailed(
            f"the layers disagree, for example in {[row.asDict() for row in mismatches]}"
        )
    return report


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and gold from the accounts, then reconcile the stored row counts and amounts against bronze."""
    folder = make_scratch_folder(spark, "reconciliation")
    bronze = load(spark, data_dir, "bronze_accounts")
    silver = parquet_overwrite(
        build_silver(bronze, BRONZE_FARM_OUTPUT), join_path(folder, "silver")
    )
    return reconcile_layers(
        bronze,
        silver,
        write_gold(silver, join_path(folder, "gold"), FARM_OUTPUT, unique=True),
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, relative_tolerance: float = 0.01
) -> DataFrame:
    """Return the silver keys ``added``, ``removed`` or ``changed`` by over ``relative_tolerance`` of the old value."""
    old_pib = col("old.pib")
    new_pib = col("new.pib")
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(exceeds_tolerance(new_pib, old_pib, relative_tolerance), "changed")
    )
    changes = pair_editions(old, new, KEY).select(
        *KEY,
        change_type.alias("change_type"),
        old_pib.alias("old_pib"),
        new_pib.alias("new_pib"),
    )
    return changes.where(col("change_type").isNotNull())


def silver_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a refresh from the accounts and return the changes it would make to the stored silver panel."""
    refreshed = build_silver(
        load(spark, data_dir, "bronze_accounts"), BRONZE_FARM_OUTPUT
    )
    return diff_snapshots(load(spark, data_dir, "silver_panel"), refreshed)
