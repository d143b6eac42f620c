"""Check the accounts against the municipality register: repair records, and find and impute missing reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    nvl,
    product,
    sequence,
    try_divide,
    when,
)

from panelmill.accounts import (
    filter_registered,
    select_valid_amounts,
    sum_valid_amounts,
)
from panelmill.functions.cells import cast_comma_measure, cast_measure, cast_period
from panelmill.functions.numbers import is_valid_amount, sum_or_zero, years_between
from panelmill.operators.joins import join_skewed, join_summary
from panelmill.operators.ordered import number_distinct_periods
from panelmill.quality.names import SPELLING_KEY, resolve_names
from panelmill.quality.rows import deduplicate_rows
from panelmill.sources.lake import load
from panelmill.sources.scratch import materialize
from panelmill.spec import Names


def repair_accounts(bronze: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Sum farm output by official id and year, fixing data quality issues that the daily refresh doesn't handle.

    Deduplicates rows, parses decimal commas and keeps same-named municipalities separate. Rows without a registered id
    are resolved by name if the match is unique (counted in ``matched_rows``), and otherwise grouped under a null id.
    """
    raw_amount = col("vab_agropecuaria")
    typed = deduplicate_rows(bronze).withColumns(
        {
            "ano": cast_period(col("ano")),
            "pib": coalesce(cast_measure(raw_amount), cast_comma_measure(raw_amount)),
        }
    )
    totals = materialize(
        typed.where(col("ano").isNotNull() & is_valid_amount(col("pib")))
        .groupBy("municipio_id", *SPELLING_KEY, "ano")
        .agg(F.sum("pib").alias("pib"), count("*").alias("rows"))
    )
    official_ids = municipalities.select(
        "municipio_id", col("municipio_id").alias("official_id")
    )
    joined = materialize(
        join_skewed(
            totals, official_ids, "municipio_id", spread=SPELLING_KEY, how="left"
        )
    )

    unregistered = joined.where(col("official_id").isNull())
    unique_matches = resolve_names(unregistered, municipalities).where(
        col("best_matches") == 1
    )
    resolved = join_skewed(
        unregistered,
        unique_matches,
        SPELLING_KEY,
        spread=["municipio_id", "ano"],
        how="left",
    )
    combined = joined.dropna(subset="official_id").unionByName(
        resolved, allowMissingColumns=True
    )
    return combined.groupBy(
        coalesce("official_id", "matched_id").alias("municipio_id"), "ano"
    ).agg(
        F.sum("pib").alias("pib"),
        F.sum("rows").alias("source_rows"),
        sum_or_zero(when(col("matched_id").isNotNull(), col("rows"))).alias(
            "matched_rows"
        ),
    )


def repaired_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the farm panel keyed by official id instead of name, with known raw data issues fixed."""
    return repair_accounts(
        load(spark, data_dir, "bronze_accounts"),
        load(spark, data_dir, "municipalities"),
    )


def find_missing_reports(
    bronze: DataFrame,
    municipalities: DataFrame,
    splits: DataFrame,
    years: Sequence[int],
) -> DataFrame:
    """Return each registered municipality and year with no valid farm amount, and its count of ``unusable_rows``.

    A municipality created by a split isn't expected to report for earlier years. A null split year defaults to the
    child's first year with a valid amount, or to the latest of ``years`` if it has none.
    """
    valid_amounts = select_valid_amounts(bronze, {"pib": "vab_agropecuaria"}).dropna()
    first_years = valid_amounts.groupBy("municipio_id").agg(
        F.min("ano").alias("first_year")
    )
    split_years = splits.select(
        col("child_id").alias("municipio_id"), "split_year"
    ).distinct()
    founding_year = F.min(coalesce("split_year", "first_year", lit(max(years)))).alias(
        "founded"
    )
    founded = (
        split_years.join(first_years, "municipio_id", "left")
        .groupBy("municipio_id")
        .agg(founding_year)
    )
    expected = (
        municipalities.join(founded, "municipio_id", "left")
        .withColumn("ano", explode(lit(list(years))))
        .where(col("founded").isNull() | (col("founded") <= col("ano")))
    )
    amounts = select_valid_amounts(bronze, {"pib": "vab_agropecuaria"}, years)
    counts = amounts.groupBy("municipio_id", "ano").agg(
        count("*").alias("rows"), count("pib").alias("usable_rows")
    )
    coverage = expected.join(counts, ["municipio_id", "ano"], "left").fillna(
        0, ["rows", "usable_rows"]
    )
    return coverage.where(col("usable_rows") == 0).select(
        "municipio_id", "ano", "uf", "nome", col("rows").alias("unusable_rows")
    )


def missing_reports(
    spark: SparkSession, data_dir: str, years: Sequence[int] = range(2010, 2022)
) -> DataFrame:
    """List missing reports for follow-up. They understate yearly totals, and row-level checks cannot detect them."""
    table_names = ("bronze_accounts", "municipalities", "territory_splits")
    return find_missing_reports(
        *[load(spark, data_dir, name) for name in table_names], years
    )


def impute_missing_years(bronze: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Impute farm output for each panel year that a registered municipality is missing after its first report.

    The last reported value is forward-filled and scaled each year by ``state_factor``, the growth factor of the state's
    municipalities that reported in both that year and the previous one. An undefined factor is null and leaves the
    value unchanged. A series that ends early is extrapolated to the last year in which its state has such a pair.
    """
    output = filter_registered(
        sum_valid_amounts(bronze, {"pib": "vab_agropecuaria"}), municipalities, "uf"
    )
    window = Window.partitionBy("municipio_id").orderBy("ano")
    with_next = materialize(
        output.withColumns(
            {f"next_{name}": lead(name).over(window) for name in ("ano", "pib")}
        )
    )
    consecutive = with_next.where(years_between(col("ano"), col("next_ano")) == 1)
    state_factor = try_divide(F.sum("next_pib"), F.sum("pib")).alias("state_factor")
    state_growth = consecutive.groupBy("uf", col("next_ano").alias("ano")).agg(
        state_factor
    )

    def with_summary(df: DataFrame, summary: DataFrame, on: Names) -> DataFrame:
        return join_summary(df, summary, on, spread="municipio_id", how="left")

    years = number_distinct_periods(with_next, "ano").drop("group_size")
    gaps = with_summary(
        with_next,
        state_growth.groupBy("uf").agg(F.max("ano").alias("last_paced")),
        "uf",
    )
    gaps = with_summary(gaps, years.toDF("ano", "reported"), "ano").withColumn(
        "ano", nvl("next_ano", "last_paced")
    )
    gaps = with_summary(gaps, years.toDF("ano", "until"), "ano").drop("ano")
    start = col("reported") + 1
    end = col("until") - col("next_ano").isNotNull().cast("int")
    missing_years = gaps.withColumn(
        "position", explode(when(start <= end, sequence(start, end)))
    )
    with_growth = with_summary(
        with_summary(missing_years, years, "position"), state_growth, ["uf", "ano"]
    )

    factor = coalesce("state_factor", lit(1.0))
    preceding = (
        Window.partitionBy("municipio_id", "reported")
        .orderBy("ano")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_pib = col("pib") * coalesce(product(factor).over(preceding), lit(1.0))
    filled = with_growth.select(
        "municipio_id", "ano", "uf", previous_pib.alias("previous_pib"), "state_factor"
    )
    return filled.withColumn("estimated_pib", col("previous_pib") * factor)


def estimated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing reports so that yearly totals can be completed until the actual values arrive."""
    return impute_missing_years(
        load(spark, data_dir, "bronze_accounts"),
        load(spark, data_dir, "municipalities"),
    )
