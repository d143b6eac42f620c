import math

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from panelmill.sources.warehouse import Warehouse, overwrite_jdbc_table, read_jdbc_table
from tests.helpers import assert_rows_equal, table

PANEL_SCHEMA = "municipio string, ano int, pib double"
ROWS = [
    (name, year, 1.0)
    for name in [None, "", "A", "A ", "A.", "a", "Ç\t", "𝐀" * 400]
    for year in [None, 0, 2020]
]


def read_warehouse_table(spark, warehouse, table_name):
    return read_jdbc_table(spark, warehouse, table_name, split_on="ano")


def test_overwrite_replaces_table_and_preserves_values_and_types(spark, warehouse):
    overwrite_jdbc_table(spark.range(3), warehouse, "panel")
    panel_df = table(spark, PANEL_SCHEMA, ROWS)
    overwrite_jdbc_table(panel_df, warehouse, "panel")
    assert read_warehouse_table(spark, warehouse, "panel").dtypes == panel_df.dtypes
    assert_rows_equal(read_warehouse_table(spark, warehouse, "panel"), ROWS)


def test_task_retry_does_not_leave_duplicate_rows(spark, warehouse, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(self, url, name, mode, properties):
        monkeypatch.undo()
        original_jdbc(self, url, name, mode, properties)
        original_jdbc(self, url, name, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    overwrite_jdbc_table(table(spark, PANEL_SCHEMA, ROWS), warehouse, "panel")
    assert_rows_equal(read_warehouse_table(spark, warehouse, "panel"), ROWS)


def test_partitioned_read_does_not_drop_or_duplicate_rows(
    spark, warehouse, monkeypatch
):
    rows = [*ROWS, *[("B", year, 2.0) for year in range(2000, 2030)]]
    overwrite_jdbc_table(table(spark, PANEL_SCHEMA, rows), warehouse, "panel")
    assert read_warehouse_table(spark, warehouse, "panel").rdd.getNumPartitions() == 1
    monkeypatch.setattr("panelmill.sources.warehouse.LEAST_ROWS_PER_CONNECTION", 10)
    assert read_warehouse_table(spark, warehouse, "panel").rdd.getNumPartitions() == 4
    assert_rows_equal(read_warehouse_table(spark, warehouse, "panel"), rows)


def test_skewed_years_are_read_into_balanced_partitions(spark, warehouse, monkeypatch):
    rows = [
        ("A", 2020 if i % 10 else i // 100 or None, i / 7 or None)
        for i in range(10_000)
    ]
    overwrite_jdbc_table(
        table(spark, PANEL_SCHEMA, [*rows, ("A", 2020, None)]), warehouse, "panel"
    )
    monkeypatch.setattr("panelmill.sources.warehouse.LEAST_ROWS_PER_CONNECTION", 1000)
    result_df = read_jdbc_table(spark, warehouse, "panel", ["ano", "pib"])
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.3 * len(rows) / 8
    assert_rows_equal(result_df, [*rows, ("A", 2020, None)])


def test_repr_does_not_expose_credentials():
    # These are dummy credentials.
    assert "invented" not in repr(
        Warehouse("jdbc:example://db?password=invented", {"password": "invented"})
    )
