"""Referential integrity checks for municipality ids. Reports by official id silently drop or group orphaned rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from panelmill.functions.numbers import sum_or_zero
from panelmill.sources.lake import load

# Foreign keys to the municipality register, by input table.
ID_COLUMNS = {
    "bronze_accounts": ["municipio_id"],
    "population_counts": ["municipio_id"],
    "borders": ["municipio_id", "neighbour_id"],
    "territory_splits": ["child_id", "parent_id"],
}


def check_foreign_keys(
    foreign_keys: Mapping[str, DataFrame], municipalities: DataFrame
) -> DataFrame:
    """Count the rows with null or unknown ids, and the distinct ids, in every column of the given tables.

    Rows are pre-aggregated by id, so the register is joined only once, against one row per column and id.
    """
    unpivoted = [
        df.unpivot([], df.columns, "column_name", "id").withColumn(
            "table_name", lit(name)
        )
        for name, df in foreign_keys.items()
    ]
    id_counts = (
        reduce(DataFrame.unionByName, unpivoted)
        .groupBy("table_name", "column_name", "id")
        .count()
    )
    joined = id_counts.join(
        municipalities.select("municipio_id"), col("id") == col("municipio_id"), "left"
    )
    row_count = col("count")
    is_unknown = col("id").isNotNull() & col("municipio_id").isNull()
    return joined.groupBy("table_name", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        sum_or_zero(when(col("id").isNull(), row_count)).alias("null_rows"),
        sum_or_zero(when(is_unknown, row_count)).alias("unknown_rows"),
        count_if(is_unknown).alias("unknown_ids"),
        count("municipio_id").alias("registered_ids"),
    )


def id_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the municipality ids in the input tables against the official register."""
    foreign_keys = {
        name: load(spark, data_dir, name).select(columns)
        for name, columns in ID_COLUMNS.items()
    }
    return check_foreign_keys(foreign_keys, load(spark, data_dir, "municipalities"))
