"""Ingest all delivered CSV files into a single bronze table, regardless of their headers.

Each line is stored with its file ID, line number and cells as strings, and each cell is tagged with the column name from
its own file's header. Schema drift (new, missing or reordered columns) never affects the table schema or earlier loads.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    xxhash64,
)

from panelmill.functions.text import split_fields, unquote
from panelmill.operators.joins import join_summary
from panelmill.plans.deliveries import extract_headers
from panelmill.sources import files
from panelmill.sources.lake import load
from panelmill.sources.scratch import make_scratch_folder

LOAD_PREFIX = "load="


def _read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path, recursiveFileLookup=True)


def land_deliveries(lines: DataFrame, path: str) -> None:
    """Append files not yet in the bronze table. Assumes a single writer and that ``lines`` contains complete files.

    Each load is staged outside the table and committed with one move, so an interrupted load is safe to retry.
    """
    spark = lines.sparkSession
    new_files = extract_headers(lines).select("file_id", "header_no", "names")
    if any(
        entry.rpartition("/")[2].startswith(LOAD_PREFIX)
        for entry in files.entries(spark, path)
    ):
        new_files = new_files.join(
            _read_landed_lines(spark, path).where("is_header"), "file_id", "left_anti"
        )

    def build_cell(field: Column, index: Column) -> Column:
        return struct(
            get("names", index).alias("column_name"), unquote(field).alias("cell_text")
        )

    parsed_lines = join_summary(lines, new_files, "file_id", spread="line_no").select(
        "file_id",
        "line_no",
        (col("line_no") == col("header_no")).alias("is_header"),
        transform(split_fields(col("line_text")), build_cell).alias("cells"),
    )
    with files.working_folder(spark, path, "_landing") as staging_dir:
        parsed_lines.write.parquet(staged_path := files.join_path(staging_dir, "lines"))
        files.move(
            spark, staged_path, files.join_path(path, LOAD_PREFIX + uuid.uuid4().hex)
        )


def read_landed_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read the bronze table as one row per non-empty data cell; cells past the header width have a null column name."""
    cells = (
        _read_landed_lines(spark, path)
        .where(~col("is_header"))
        .select("file_id", "line_no", posexplode("cells"))
    )
    return cells.select(
        "file_id", "line_no", (col("pos") + 1).alias("field_no"), "col.*"
    ).where("cell_text != ''")


def delivery_landing(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Ingest all delivered files in several batches and return the stored cells.

    Each batch also includes the files of all earlier batches, simulating a landing folder that is never cleared.
    """
    lines = load(spark, data_dir, "csv_lines")
    path = make_scratch_folder(spark, "bronze")
    arrival_batch = pmod(xxhash64("file_id"), lit(num_batches))
    for batch_id in range(num_batches):
        land_deliveries(lines.where(arrival_batch <= batch_id), path)
    return read_landed_cells(spark, path)
