"""Helpers for building test DataFrames and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelmill.session import get_local_session

# Spark aborts a stage after four consecutive failed attempts.
MAX_SHUFFLE_LOSSES = 3


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Return a local SparkSession, setting its checkpoint directory unless it already has one."""
    spark = get_local_session(cores=8)
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, wanted {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the tables in ``data_dir``."""
    spark_types = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            spark_types.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(
            zip(expected.columns, types)
        ), f"{actual.dtypes} against {expected.columns} {types}"
        assert_rows_equal(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle in its plan."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return list(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop join, scalar Python UDF or single-partition Python map."""
    plan = get_physical_plan(df)
    single_partition_map_pattern = (
        r"MapIn.*\n(?:(?!.*Exchange).*\n)*.*Exchange SinglePartition"
    )
    assert not re.search(
        f"CartesianProduct|NestedLoopJoin|EvalPython|{single_partition_map_pattern}",
        plan,
    ), plan


def run_with_shuffle_loss(spark: SparkSession, check: Callable[[], None]) -> None:
    """Run ``check``, dropping all shuffle outputs a few times while it is reading a shuffle."""
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()

    def is_reading_shuffle() -> bool:
        active_jobs = map(status_tracker.getJobInfo, status_tracker.getActiveJobsIds())
        return any(job and len(job.stageIds) > 1 for job in active_jobs)

    loss_count = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(check)
        while (
            loss_count < MAX_SHUFFLE_LOSSES and wait([future], timeout=0.005).not_done
        ):
            if is_reading_shuffle():
                map_output_tracker.removeOutputsOnExecutor(
                    spark.sparkContext.getConf().get("spark.executor.id")
                )
                loss_count += 1
                wait([future], timeout=0.3)
        future.result()
    assert loss_count > 0


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
