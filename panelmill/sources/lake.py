"""Full-table reads and overwrites in a data lake."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelmill.sources import files

SUPPORTED_FILE_FORMATS = ("parquet", "orc", "avro")
PREVIOUS_VERSIONS_FOLDER = "_earlier_editions"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its stored schema."""
    return spark.read.parquet(path)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table: the file or folder ``<name>.parquet`` in ``data_dir``."""
    return files.join_path(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return read_parquet(spark, input_path(data_dir, name))


def _read_back(rows: DataFrame, path: str, table_format: str) -> DataFrame:
    reader = rows.sparkSession.read
    return (reader.schema(rows.schema) if table_format == "parquet" else reader).load(
        path, format=table_format
    )


def parquet_overwrite(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table, optionally partitioned by ``partition_by``, and return the written data."""
    rows.write.save(
        path,
        "parquet",
        mode="overwrite",
        partitionBy=partition_by,
        partitionOverwriteMode="static",
    )
    written_df = _read_back(rows, path, "parquet")
    return written_df.select(rows.columns) if partition_by else written_df


def _swap_table_version(
    spark: SparkSession, staged_path: str, folder: str, name: str
) -> None:
    path = files.join_path(folder, name)
    archive_dir = files.join_path(folder, PREVIOUS_VERSIONS_FOLDER, name)
    if not files.exists(spark, path):
        files.move(spark, staged_path, path)
        return
    files.make_folder(spark, archive_dir)
    archived_path = files.join_path(
        archive_dir, f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    )
    files.move(spark, path, archived_path)
    try:
        files.move(spark, staged_path, path)
    except BaseException:
        files.move(spark, archived_path, path)
        raise


def overwrite_table(
    rows: DataFrame, folder: str, name: str, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite table ``name`` in ``folder`` and return the written data. A failed write leaves the table unchanged.

    Supports any self-describing format available to the session. Plain file formats are written to a staging folder
    and renamed into place once complete. The previous version is archived under `PREVIOUS_VERSIONS_FOLDER`, named
    by the time it was replaced. Other formats, such as ``delta``, rely on their own transactions.
    """
    spark = rows.sparkSession
    path = files.join_path(folder, name)
    if table_format in SUPPORTED_FILE_FORMATS:
        with files.working_folder(spark, folder, "_new_edition") as staging_dir:
            rows.write.save(
                staged_path := files.join_path(staging_dir, "rows"), table_format
            )
            _swap_table_version(spark, staged_path, folder, name)
    else:
        rows.write.save(path, table_format, mode="overwrite")
    return _read_back(rows, path, table_format)


def read_table(
    spark: SparkSession, folder: str, name: str, table_format: str = "parquet"
) -> DataFrame:
    """Read table ``name`` in ``folder``, falling back to its latest archived version if a writer crashed mid-swap."""
    path = files.join_path(folder, name)
    if not files.exists(spark, path):
        path = max(
            files.entries(
                spark, files.join_path(folder, PREVIOUS_VERSIONS_FOLDER, name)
            ),
            default=path,
        )
    return spark.read.load(path, format=table_format)


def create_seed_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as a hard-coded lookup table. Column types are inferred."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row, strict=True)) for row in rows])
    )
