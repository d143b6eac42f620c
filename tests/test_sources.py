from pathlib import Path

import pytest
from pyspark.sql.functions import col

from panelmill.accounts import RAW_HEADERS, yearly_table
from panelmill.plans.steps import accounts_from_csv
from panelmill.sources import scratch
from panelmill.sources.lake import load, create_seed_table, overwrite_table
from panelmill.sources.partitioned import PartitionedTable
from tests.helpers import assert_rows_equal, table

PANEL_SCHEMA = "municipio string, ano int, pib double"
STORED_ROWS = [
    ("A", 2019, 1.0),
    ("A", 2020, 2.0),
    ("B", 2020, 3.0),
    ("A", 2021, 4.0),
    (None, None, 5.0),
]


def test_csv_round_trip_preserves_raw_values(spark, data_dir):
    expected_df = (
        load(spark, data_dir, "bronze_accounts").select(*RAW_HEADERS).replace("", None)
    )
    assert_rows_equal(accounts_from_csv(spark, data_dir), expected_df.collect())


def test_seed_rows_are_written_to_table(spark, tmp_path):
    rows = [(2022, "AA", 30), (2022, "BB", 18)]
    stored_df = overwrite_table(
        create_seed_table(spark, rows, ["ano", "uf", "pib"]), str(tmp_path), "targets"
    )
    assert stored_df.dtypes == [("ano", "bigint"), ("uf", "string"), ("pib", "bigint")]
    assert_rows_equal(stored_df, rows)


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = scratch.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.panelmill.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors"):
        scratch.get_shared_folder(spark)


@pytest.fixture
def stored(spark, tmp_path):
    panel_table = yearly_table(spark, str(tmp_path / "silver"), "pib double")
    panel_table.initialize(table(spark, PANEL_SCHEMA, STORED_ROWS))
    return panel_table


def get_file_mtimes(panel_table, *partitions):
    return {
        path: path.stat().st_mtime_ns
        for partition in partitions
        for path in (Path(panel_table.path) / partition).iterdir()
    }


def test_merge_upserts_and_deletes_idempotently(spark, stored):
    original_mtimes = get_file_mtimes(stored, "ano=2019")
    deletions = [("A", 2021, None), (None, None, None), ("Absent", 1, None)]
    changes_df = table(
        spark, PANEL_SCHEMA, [("A", 2020, 7.0), ("N", 2022, 8.0), *deletions]
    )
    for _ in range(2):
        stored.merge(changes_df, removed=col("pib").isNull())
        on_disk_df = spark.read.parquet(stored.path).select("municipio", "ano", "pib")
        assert_rows_equal(
            on_disk_df,
            [("A", 2019, 1.0), ("A", 2020, 7.0), ("B", 2020, 3.0), ("N", 2022, 8.0)],
        )
    assert get_file_mtimes(stored, "ano=2019") == original_mtimes


def test_merge_recovers_from_failed_partition_overwrite_without_data_loss(
    spark, stored, monkeypatch
):
    def truncate_partition_and_fail(*_):
        spark.range(0).write.parquet(f"{stored.path}/ano=2020", mode="overwrite")
        raise ConnectionError

    changes_df = table(spark, PANEL_SCHEMA, [("A", 2020, 7.0)])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            PartitionedTable, "_overwrite_periods", truncate_partition_and_fail
        )
        stored.merge(changes_df)
    stored.merge(changes_df)
    assert_rows_equal(stored.read([2020]), [("A", 2020, 7.0), ("B", 2020, 3.0)])


def test_table_is_initialized_only_once(spark, stored):
    stored.initialize(table(spark, PANEL_SCHEMA, []))
    assert_rows_equal(stored.read(), STORED_ROWS)
