"""Column profiling of the raw accounts before cleaning."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from panelmill.accounts import BRONZE_GDP
from panelmill.errors import log
from panelmill.functions.numbers import sum_or_zero
from panelmill.functions.text import column_named
from panelmill.operators.cleanse import typed_columns
from panelmill.operators.profile import preview_table
from panelmill.sources.lake import load

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
NAME_SKETCH_BITS = 14
MERGE_BUCKETS = 64


def table_preview(
    spark: SparkSession,
    data_dir: str,
    table: str = "bronze_accounts",
    n: int = 5,
    order_by: str = "row_id",
) -> DataFrame:
    """Log the column names of an input table and return its first rows."""
    columns, first_rows = preview_table(load(spark, data_dir, table), n, order_by)
    log.info("%s has the columns %s", table, ", ".join(columns))
    return first_rows


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _unpivot_columns(df: DataFrame, column_names: list[str]) -> DataFrame:
    """Unpivot to one row per cell, where ``place`` is the column's index in ``column_names``."""
    return df.select(
        posexplode(array(*map(column_named, column_names))).alias("place", "cell")
    )


def profile_string_columns(df: DataFrame) -> DataFrame:
    """Return one row per string column with its row, null and exact distinct counts, min, max and maximum length."""
    column_names = _get_string_columns(df)
    value_counts = _unpivot_columns(df, column_names).groupBy("place", "cell").count()
    stats = value_counts.groupBy("place").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("cell").isNull(), col("count"))).alias("null_count"),
        count("cell").alias("distinct_count"),
        F.min("cell").alias("min_text"),
        F.max("cell").alias("max_text"),
        F.max(length("cell")).alias("max_length"),
    )
    columns_df = df.sparkSession.tvf.posexplode(lit(column_names)).toDF(
        "place", "column_name"
    )
    return (
        columns_df.join(stats, "place", "left")
        .drop("place")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the accounts using the unmodified raw values."""
    return profile_string_columns(load(spark, data_dir, "bronze_accounts"))


def find_frequent_values(df: DataFrame, share: float) -> DataFrame:
    """Return every value that makes up at least ``share`` of a string column, and none below half that share.

    Only frequent-item sketches are shuffled, never the values. A sketch overcounts by at most 3.5 rows per
    ``max_items_tracked`` rows, kept within a quarter of ``share``; the threshold is midway between the two bounds.
    """
    column_names = _get_string_columns(df)
    max_items_tracked = math.ceil(14 / share)
    # Merge the sketches in two stages so that no single task receives one from every other task.
    partial_sketches = (
        _unpivot_columns(df, column_names)
        .groupBy("place", (spark_partition_id() % MERGE_BUCKETS).alias("lane"))
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(cell, {max_items_tracked})").alias("sketch"),
        )
    )
    sketches = partial_sketches.groupBy("place").agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    candidates = sketches.select(
        "place",
        "rows",
        inline(expr(f"approx_top_k_estimate(sketch, {max_items_tracked})")),
    )
    return candidates.where(
        col("item").isNotNull() & (col("count") >= 0.75 * share * col("rows"))
    ).select(
        get(lit(column_names), "place").alias("column_name"),
        col("item").alias("cell_value"),
        col("count").alias("count_estimate"),
    )


def frequent_raw_values(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find frequent values in the string columns of the accounts, such as placeholders and hot keys."""
    return find_frequent_values(load(spark, data_dir, "bronze_accounts"), share)


def estimate_coverage(bronze: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct name counts by state and year, by state, by year and overall.

    HyperLogLog sketches are built once at the finest grain and then merged for the coarser grains.
    """
    named_df = bronze.where(col("nome_do_municipio") != "").select(
        typed_columns(BRONZE_GDP)
    )
    # Hash the names because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("municipio"), NAME_SKETCH_BITS)
    by_state_year = named_df.groupBy("uf", "ano").agg(
        count("*").alias("row_count"), sketch.alias("names")
    )
    agg_exprs = [
        sum_or_zero("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("names")).alias("name_estimate"),
    ]
    grain = get(lit(["state_year", "state", "year"]), grouping_id().cast("int"))
    grouped = by_state_year.groupingSets(
        [["uf", "ano"], ["uf"], ["ano"]], "uf", "ano"
    ).agg(grain.alias("grain"), *agg_exprs)
    overall = by_state_year.agg(lit("all").alias("grain"), *agg_exprs)
    coverage = grouped.unionByName(overall, allowMissingColumns=True)
    return coverage.select("grain", "uf", "ano", "row_count", "name_estimate")


def approx_distinct_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct municipality names to reveal coverage gaps in the deliveries."""
    return estimate_coverage(load(spark, data_dir, "bronze_accounts"))
