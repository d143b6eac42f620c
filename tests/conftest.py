import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from panelmill.operators import joins
from panelmill.sources.warehouse import scratch_warehouse
from tests import odd_tables
from tests.helpers import assert_scalable, settings, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample input tables, covering about a thousand municipalities."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write small input tables of edge cases and return their directory."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.build_tables(finite=False)
    )


@pytest.fixture(scope="session")
def finite_odd_dir(spark, tmp_path_factory) -> str:
    """Like `odd_dir`, but without NaN and infinity, which the embedded database cannot store."""
    return odd_tables.write(
        tmp_path_factory.mktemp("finite"), odd_tables.build_tables(finite=True)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.SCHEMAS, ())
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark):
    with scratch_warehouse(spark) as database:
        yield database


@pytest.fixture(scope="module")
def guarded_writes():
    """Run `assert_scalable` on every written DataFrame, since a job's result may be just a scan of its output."""
    original_init = DataFrameWriter.__init__

    def checked_init(writer, df):
        assert_scalable(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", checked_init)
        yield


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths on small tables: many tasks, hot keys and almost no broadcast joins."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 3)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 20)
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
