"""Intermediate tables materialized to the cluster's shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from panelmill.sources.files import join_path, make_temporary_folder, working_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where tasks share the driver's memory and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, only a local session falls back to a temporary one."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_session(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelmill-"))
    return spark.sparkContext.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    return make_temporary_folder(spark, get_shared_folder(spark), f"panelmill-{label}")


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so that it is computed only once.

    Besides truncating the lineage, this gives Spark accurate size statistics for choosing a join strategy.
    """
    return _write_and_read_back(
        rows, join_path(make_scratch_folder(rows.sparkSession, "table"), "rows")
    )


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a scoped `materialize` for a job's intermediate results, which are deleted when the context exits."""
    table_ids = count()
    with working_folder(spark, get_shared_folder(spark), "panelmill-interim") as folder:
        yield lambda rows: _write_and_read_back(
            rows, join_path(folder, str(next(table_ids)))
        )
