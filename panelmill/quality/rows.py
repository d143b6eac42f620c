"""Row-level quality checks on bronze: invalid amounts, duplicate rows and inconsistent totals."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from panelmill.accounts import BRONZE_FARM_OUTPUT, KEY, SECTOR_COLUMNS
from panelmill.functions.cells import cast_comma_measure, cast_measure, empty_to_null
from panelmill.functions.numbers import is_finite, sum_or_zero
from panelmill.operators.cleanse import filter_non_negative, typed_columns
from panelmill.operators.joins import join_null_safe
from panelmill.sources.files import join_path
from panelmill.sources.lake import load, parquet_overwrite
from panelmill.sources.scratch import make_scratch_folder

# The components that sum to GDP, and all six amount columns.
GDP_COMPONENT_COLUMNS = [*SECTOR_COLUMNS.values(), "impostos"]
AMOUNT_COLUMNS = [*GDP_COMPONENT_COLUMNS, "pib_total"]


def _validation_status() -> Column:
    raw_amount = col("vab_agropecuaria")
    amount = cast_measure(raw_amount)
    return (
        when(amount >= 0, "kept")
        .when(amount < 0, "negative")
        .when(empty_to_null(raw_amount).isNull(), "missing")
        .otherwise("unreadable")
    )


def validate_rows(
    bronze: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid rows with typed columns, quarantine the rest with raw values, and return all with their status."""
    validated = bronze.withColumn("verdict", _validation_status())
    output_columns = ["row_id", *typed_columns(BRONZE_FARM_OUTPUT), "verdict"]
    is_valid = col("verdict") == "kept"
    valid = parquet_overwrite(
        validated.where(is_valid).select(output_columns), valid_path
    )
    quarantined = parquet_overwrite(validated.where(~is_valid), quarantine_path)
    return valid.unionByName(quarantined.select(output_columns))


def bronze_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every bronze row and classify its farm amount as ``kept``, ``missing``, ``unreadable`` or ``negative``."""
    folder = make_scratch_folder(spark, "validation")
    bronze = load(spark, data_dir, "bronze_accounts")
    return validate_rows(
        bronze, join_path(folder, "kept"), join_path(folder, "quarantine")
    )


def deduplicate_rows(bronze: DataFrame) -> DataFrame:
    """Deduplicate on all data columns, keeping the first row ingested (lowest ``row_id``).

    Uses an aggregation rather than a window, so heavily duplicated rows are combined before the shuffle.
    """
    grouped = bronze.groupBy(bronze.drop("row_id", "loaded_at").columns)
    deduplicated = grouped.agg(
        F.min("row_id").alias("row_id"),
        min_by("loaded_at", "row_id").alias("loaded_at"),
    )
    return deduplicated.select(bronze.columns)


def summarize_yearly_ingestion(bronze: DataFrame) -> DataFrame:
    """Return the bronze row count, dropped row count and total valid farm output for each parsed year."""
    valid_amount = when(col("pib") >= 0, col("pib"))
    return (
        bronze.select(typed_columns(BRONZE_FARM_OUTPUT))
        .groupBy("ano")
        .agg(
            count("*").alias("bronze_rows"),
            count_if(valid_amount.isNull()).alias("dropped_rows"),
            sum_or_zero(valid_amount).alias("kept_amount"),
        )
    )


def write_deduplicated_accounts(bronze: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated accounts; return yearly row and duplicate counts, and the totals before and after."""
    before = summarize_yearly_ingestion(bronze).withColumnsRenamed(
        {"bronze_rows": "row_count", "kept_amount": "pib_as_loaded"}
    )
    after = summarize_yearly_ingestion(
        parquet_overwrite(deduplicate_rows(bronze), path)
    )
    return join_null_safe(before, after, "ano").select(
        "ano",
        "row_count",
        (col("row_count") - col("bronze_rows")).alias("resent_rows"),
        "pib_as_loaded",
        col("kept_amount").alias("pib_without_resent"),
    )


def resent_row_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate rows inflate each year's farm output."""
    path = join_path(make_scratch_folder(spark, "resent"), "bronze")
    return write_deduplicated_accounts(load(spark, data_dir, "bronze_accounts"), path)


def recover_decimal_commas(bronze: DataFrame) -> DataFrame:
    """Build the farm panel including decimal-comma amounts such as ``1.234,56``, and count recovered rows per key."""
    comma_amount = cast_comma_measure(col("vab_agropecuaria"))
    typed = bronze.select(
        *typed_columns(BRONZE_FARM_OUTPUT), comma_amount.alias("local")
    )
    valid = filter_non_negative(
        typed.withColumn("pib", coalesce("pib", "local")), "pib"
    )
    return valid.groupBy(KEY).agg(
        F.sum("pib").alias("pib"), count("local").alias("recovered_rows")
    )


def decimal_comma_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver panel with decimal-comma amounts parsed instead of dropped."""
    return recover_decimal_commas(load(spark, data_dir, "bronze_accounts"))


def _filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns without predicate pushdown, which would parse every value several times."""
    return df.select(inline(when(condition, array(struct(*df.columns)))))


def find_unbalanced_rows(bronze: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return rows whose reported GDP differs from sectors plus taxes by more than ``tolerance``, at three decimals.

    Only rows with six finite amounts are checked; negative amounts are included.
    """
    typed = bronze.select(
        "row_id", *[cast_measure(col(name)).alias(name) for name in AMOUNT_COLUMNS]
    )
    reported = col("pib_total")
    total = reduce(add, map(col, GDP_COMPONENT_COLUMNS))
    # Rounding is slow and changes the difference by at most 0.001, so skip it for rows well within the tolerance.
    is_candidate = is_finite(greatest(*map(F.abs, AMOUNT_COLUMNS))) & (
        F.abs(reported - total) > tolerance - 0.002
    )
    totals = typed.select(
        "row_id",
        reported.alias("reported"),
        when(is_candidate, F.round(total, 3)).alias("computed"),
    )
    differences = totals.withColumn(
        "gap", F.round(col("reported") - col("computed"), 3)
    )
    return _filter_without_pushdown(differences, F.abs("gap") > tolerance)


def accounts_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bronze rows in which GDP isn't the sum of the four sectors and net taxes."""
    return find_unbalanced_rows(load(spark, data_dir, "bronze_accounts"))


def derive_missing_amounts(bronze: DataFrame) -> DataFrame:
    """For rows with exactly five finite amounts, return the sixth's raw value and the value that balances the row."""
    typed = bronze.withColumns(
        {f"{name}_read": cast_measure(col(name)) for name in AMOUNT_COLUMNS}
    )
    amounts = {
        name: when(is_finite(col(f"{name}_read")), col(f"{name}_read"))
        for name in AMOUNT_COLUMNS
    }
    *components, total = [coalesce(amount, lit(0.0)) for amount in amounts.values()]
    balance = when(amounts["pib_total"].isNull(), reduce(add, components)).otherwise(
        total - reduce(add, components)
    )
    null_count = reduce(
        add, [amount.isNull().cast("int") for amount in amounts.values()]
    )
    raw_fields = [
        struct(lit(name).alias("column_name"), col(name).alias("cell"))
        for name in AMOUNT_COLUMNS
    ]
    missing = coalesce(
        *[
            when(amount.isNull(), field)
            for amount, field in zip(amounts.values(), raw_fields)
        ]
    )
    derived = typed.select(
        "row_id",
        missing.alias("gap"),
        when(null_count == 1, F.round(balance, 3)).alias("deduced"),
    )
    return _filter_without_pushdown(
        derived.select("row_id", "gap.*", "deduced"), col("deduced").isNotNull()
    )


def deduced_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing and unparseable amounts from the accounting identity GDP = sectors + net taxes."""
    return derive_missing_amounts(load(spark, data_dir, "bronze_accounts"))


def summarize_loads(bronze: DataFrame) -> DataFrame:
    """For each load date, count rows by validation status and rows with incomplete keys, and sum valid farm output."""
    validated = bronze.select(
        "loaded_at",
        *typed_columns(BRONZE_FARM_OUTPUT),
        _validation_status().alias("verdict"),
    )
    status = col("verdict")
    return validated.groupBy(col("loaded_at").cast("date").alias("loaded_on")).agg(
        count("*").alias("row_count"),
        *[
            count_if(status == name).alias(f"{name}_rows")
            for name in ("kept", "missing", "unreadable", "negative")
        ],
        count_if(col("ano").isNull()).alias("undated_rows"),
        count_if(coalesce("municipio", lit("")) == "").alias("unnamed_rows"),
        sum_or_zero(when(status == "kept", col("pib"))).alias("kept_amount"),
    )


def daily_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume and quality of each daily load, to trace an issue to the load that introduced it."""
    return summarize_loads(load(spark, data_dir, "bronze_accounts"))
