"""Ingestion of CSV files with differing headers, stored as a table of ``file_id``, ``line_no`` and ``line_text``.

A file's lines are never collected into one task. Only its header is extracted, and the resulting metadata is joined
to every line. One very large file is therefore parsed with the same parallelism as many small ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from panelmill.accounts import FARM_OUTPUT
from panelmill.functions.cells import (
    DOT_DECIMAL_PATTERN,
    INTEGER,
    convert_decimal_comma,
)
from panelmill.functions.numbers import sum_or_zero
from panelmill.functions.text import header_name_of, quote, split_fields, unquote
from panelmill.operators.cleanse import build_silver
from panelmill.operators.joins import join_summary
from panelmill.sources.files import join_path
from panelmill.sources.lake import load, parquet_overwrite
from panelmill.sources.scratch import materialize, make_scratch_folder
from panelmill.spec import PanelSpec

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
WIDENING_TYPES = ["int", "bigint", "double", "string"]


def _header_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_id").agg(F.min("line_no").alias("header_no"))


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` and ``header_no``. Uses a join, as aggregating the text would sort all lines."""
    candidates = lines.select(
        "file_id", col("line_no").alias("header_no"), col("line_text").alias("header")
    )
    return join_summary(
        candidates,
        _header_line_numbers(lines),
        ["file_id", "header_no"],
        spread="header_no",
    )


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return the line number, raw field names and normalized column names of each file's first line."""
    headers = _extract_headers(lines)
    parsed = headers.withColumn(
        "raw_names", transform(split_fields(col("header")), unquote)
    ).drop("header")
    return parsed.withColumn("names", transform("raw_names", header_name_of))


def _filter_data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the non-blank lines after ``header_no`` for the given files, joined with their file's metadata.

    Lines compress so well that a modest table can have fewer partitions than cores; only then is it repartitioned.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < parallelism / 2:
        lines = lines.repartition(parallelism, "file_id", "line_no")
    is_data = (col("line_no") > col("header_no")) & col("line_text").rlike(r"\S")
    return join_summary(lines, files, "file_id", spread="line_no").where(is_data)


def _split_data_fields(lines: DataFrame) -> DataFrame:
    """Split each non-blank line after its file's header into ``fields``, preserving quotes."""
    fields = split_fields(col("line_text")).alias("fields")
    return _filter_data_lines(lines, _header_line_numbers(lines)).select(
        "file_id", fields
    )


def _find_duplicate_names(names: Column) -> Column:
    return array_distinct(
        F.filter(names, lambda name, index: array_position(names, name) <= index)
    )


def _validate_headers(lines: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return each header with its missing required columns, duplicate column names and an ``accepted`` flag."""
    errors = {
        "missing": array_except(lit(list(spec.sources)), "names"),
        "colliding": _find_duplicate_names(col("names")),
    }
    return (
        extract_headers(lines)
        .withColumns(errors)
        .withColumn("accepted", size("missing") + size("colliding") == 0)
    )


def map_headers(lines: DataFrame) -> DataFrame:
    """Return one row per header field with its normalized name and whether that name is duplicated in the file."""
    headers = extract_headers(lines).withColumn(
        "colliding", _find_duplicate_names(col("names"))
    )
    fields = headers.select(
        "file_id", "colliding", posexplode(arrays_zip("raw_names", "names"))
    )
    return fields.select(
        "file_id",
        (col("pos") + 1).alias("field_no"),
        col("col.raw_names").alias("raw_name"),
        col("col.names").alias("column_name"),
        array_contains("colliding", col("col.names")).alias("collides"),
    )


def csv_header_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the header fields of the delivered files to normalized column names."""
    return map_headers(load(spark, data_dir, "csv_lines"))


def _infer_narrowest_type(cell: Column) -> Column:
    """Return the index in `WIDENING_TYPES` of the narrowest type that can represent the cell."""
    integer_type = (
        when(cell.try_cast("int").isNotNull(), 0)
        .when(cell.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    numeric_type = when(cell.rlike(rf"^ *{INTEGER} *\z"), integer_type).otherwise(2)
    return when(
        cell.rlike(rf"^ *(?:{DOT_DECIMAL_PATTERN}) *\z"), numeric_type
    ).otherwise(3)


def infer_types(lines: DataFrame) -> DataFrame:
    """Return one row per header field with its count of non-empty cells and the narrowest type that fits them all."""
    # Use an outer explode: for a plain one, Spark adds a filter that splits every line two more times.
    fields = _split_data_fields(lines).select("file_id", posexplode_outer("fields"))
    cells = fields.where(~col("col").isin("", '""')).select(
        "file_id", "pos", unquote(col("col")).alias("cell")
    )
    column_stats = cells.groupBy("file_id", "pos").agg(
        F.max(_infer_narrowest_type(col("cell"))).alias("widest"),
        count("*").alias("filled_count"),
    )
    header_fields = extract_headers(lines).select("file_id", posexplode("raw_names"))
    return header_fields.join(column_stats, ["file_id", "pos"], "left").select(
        "file_id",
        (col("pos") + 1).alias("field_no"),
        coalesce(get(lit(WIDENING_TYPES), "widest"), lit("string")).alias(
            "inferred_type"
        ),
        coalesce("filled_count", lit(0)).alias("filled_count"),
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types from all of its lines to reveal schema drift."""
    return infer_types(load(spark, data_dir, "csv_lines"))


def validate_deliveries(lines: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return one row per file with its header validation result and counts of lines with too few or too many fields."""
    files = _validate_headers(lines, spec).select(
        "file_id",
        "accepted",
        array_join("missing", ",").alias("missing_columns"),
        size("colliding").alias("colliding_names"),
        size("names").alias("header_width"),
    )
    width_counts = (
        _split_data_fields(lines)
        .groupBy("file_id", size("fields").alias("width"))
        .count()
    )
    width_diff = col("width") - col("header_width")
    line_count = col("count")
    return (
        files.join(width_counts, "file_id", "left")
        .groupBy("file_id", "accepted", "missing_columns", "colliding_names")
        .agg(
            sum_or_zero(line_count).alias("data_lines"),
            sum_or_zero(when(width_diff < 0, line_count)).alias("short_lines"),
            sum_or_zero(when(width_diff > 0, line_count)).alias("long_lines"),
        )
    )


def csv_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file against the farm output spec and count its malformed lines."""
    return validate_deliveries(load(spark, data_dir, "csv_lines"), FARM_OUTPUT)


def _format_error(label: str, names_col: str) -> Column:
    return when(
        size(names_col) > 0, concat(lit(f"{label}: "), array_join(names_col, ","))
    )


def ingest_deliveries(
    lines: DataFrame, spec: PanelSpec, silver_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite the silver table with all accepted files, each parsed using its own header, and return it.

    Lines from rejected files overwrite the quarantine table, along with the rejection ``reason``.
    """
    files = materialize(_validate_headers(lines, spec))
    reason = concat_ws(
        "; ",
        _format_error("missing columns", "missing"),
        _format_error("colliding names", "colliding"),
    )
    rejected = files.where(~col("accepted")).select("file_id", reason.alias("reason"))
    parquet_overwrite(
        join_summary(lines, rejected, "file_id", spread="line_no"), quarantine_path
    )

    field_indices = array(
        *[(array_position("names", source) - 1).cast("int") for source in spec.sources]
    )
    layouts = files.where("accepted").select(
        "file_id", "header_no", field_indices.alias("places")
    )
    cells = [
        unquote(get("fields", col("places")[i])).alias(source)
        for i, source in enumerate(spec.sources)
    ]
    raw = (
        _filter_data_lines(lines, layouts)
        .select("places", split_fields(col("line_text")).alias("fields"))
        .select(cells)
    )
    return parquet_overwrite(build_silver(raw, spec), silver_path)


def _ingest_to_scratch_silver(lines: DataFrame) -> DataFrame:
    scratch_dir = make_scratch_folder(lines.sparkSession, "deliveries")
    return ingest_deliveries(
        lines,
        FARM_OUTPUT,
        join_path(scratch_dir, "silver"),
        join_path(scratch_dir, "quarantine"),
    )


def csv_deliveries_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered files that have the required columns into one silver panel of farm output."""
    return _ingest_to_scratch_silver(load(spark, data_dir, "csv_lines"))


def convert_semicolon_files(lines: DataFrame) -> DataFrame:
    """Convert spreadsheet exports with semicolon delimiters and decimal commas to standard CSV.

    A file is converted if its header splits into more fields on semicolons than on commas. Other files are unchanged.
    """
    text, header = col("line_text"), col("header")
    uses_semicolons = size(split_fields(header, ";")) > size(split_fields(header))
    semicolon_files = (
        _extract_headers(lines)
        .select("file_id", uses_semicolons.alias("is_local"))
        .where("is_local")
    )
    cells = transform(split_fields(text, ";"), unquote)
    csv_line = array_join(
        transform(
            cells, lambda cell: quote(coalesce(convert_decimal_comma(cell), cell))
        ),
        ",",
    )
    flagged = join_summary(
        lines, semicolon_files, "file_id", spread="line_no", how="left"
    )
    converted = when(col("is_local") & text.rlike(r"\S"), csv_line).otherwise(text)
    return flagged.withColumn("line_text", converted).drop("is_local")


def csv_semicolon_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the deliveries into a silver panel, converting semicolon-delimited files instead of rejecting them."""
    return _ingest_to_scratch_silver(
        convert_semicolon_files(load(spark, data_dir, "csv_lines"))
    )
