"""Data marts and exports for dashboards and spreadsheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from panelmill.accounts import (
    SECTOR_COLUMNS,
    filter_valid_observations,
    pool_unregistered,
    select_valid_amounts,
)
from panelmill.errors import CheckFailed
from panelmill.operators.joins import join_summary
from panelmill.plans.gold import Tables
from panelmill.sources.csv import csv_export, read_export
from panelmill.sources.files import join_path
from panelmill.sources.lake import load, create_seed_table, overwrite_table
from panelmill.sources.scratch import make_scratch_folder

FACTS = "fact_sector_output"
MUNICIPALITY_DIMENSION = "dim_municipality"
YEAR_DIMENSION = "dim_year"
SECTOR_FACT_SCHEMA = "struct<sector: string, amount: double, source_rows: bigint>"

SIZE_DIMENSION = "dim_size_class"

# Size classes with their inclusive lower bounds on yearly output, in ascending order.
SIZE_CLASSES = [
    ("very small", 0),
    ("small", 1_000),
    ("medium", 10_000),
    ("large", 100_000),
    ("very large", 1_000_000),
]


def _municipality_key() -> Column:
    """Build the key as a string, since a numeric sentinel for the unknown member could collide with a registered ID."""
    return coalesce(col("municipio_id").cast("string"), lit("unknown")).alias(
        "municipality_key"
    )


def _build_sector_facts(bronze: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Build the fact table, keeping sectors as columns through all shuffles and unpivoting them only at the end."""
    sector_totals = (
        select_valid_amounts(bronze, SECTOR_COLUMNS)
        .groupBy("municipio_id", "ano")
        .agg(
            *[F.sum(sector).alias(sector) for sector in SECTOR_COLUMNS],
            *[count(sector).alias(f"{sector}_rows") for sector in SECTOR_COLUMNS],
        )
    )
    facts = array(
        *[
            struct(lit(sector), sector, f"{sector}_rows").cast(SECTOR_FACT_SCHEMA)
            for sector in SECTOR_COLUMNS
        ]
    )
    pooled_totals = pool_unregistered(sector_totals, municipalities)
    return pooled_totals.select(_municipality_key(), "ano", inline(facts)).where(
        col("source_rows") > 0
    )


def _build_municipality_dimension(
    municipalities: DataFrame, states: DataFrame
) -> DataFrame:
    known = join_summary(
        municipalities,
        states.select("uf", "regiao"),
        "uf",
        spread="municipio_id",
        how="left",
    )
    unknown = municipalities.sparkSession.range(1, numPartitions=1).select(
        lit(None).alias("municipio_id")
    )
    members = known.unionByName(unknown, allowMissingColumns=True)
    return members.select(_municipality_key(), "municipio_id", "nome", "uf", "regiao")


def check_referential_integrity(
    facts: DataFrame, dimension: DataFrame, key: str
) -> None:
    """Raise `CheckFailed` unless every fact row matches exactly one dimension row."""
    match_counts = (
        facts.select(key).distinct().join(dimension.groupBy(key).count(), key, "left")
    )
    if (
        violations := match_counts.where(~col("count").eqNullSafe(1))
        .orderBy(key)
        .take(5)
    ):
        raise CheckFailed(
            f"no single dimension row for {key} values such as {[row[0] for row in violations]}"
        )


def write_star_schema(
    bronze: DataFrame,
    municipalities: DataFrame,
    states: DataFrame,
    prices: DataFrame,
    output_dir: str,
) -> Tables:
    """Overwrite the fact table (grain: municipality, year, sector) and its two dimensions; return them keyed by name.

    Amounts with a null or unregistered ID map to a single unknown member, so the facts sum to all valid source amounts.
    """
    dim_municipality = overwrite_table(
        _build_municipality_dimension(municipalities, states),
        output_dir,
        MUNICIPALITY_DIMENSION,
    )
    facts = overwrite_table(
        _build_sector_facts(bronze, municipalities), output_dir, FACTS
    )
    dim_year = overwrite_table(
        facts.select("ano").distinct().join(prices, "ano", "left"),
        output_dir,
        YEAR_DIMENSION,
    )
    check_referential_integrity(facts, dim_municipality, "municipality_key")
    check_referential_integrity(facts, dim_year, "ano")
    return {
        FACTS: facts,
        MUNICIPALITY_DIMENSION: dim_municipality,
        YEAR_DIMENSION: dim_year,
    }


def sector_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accounts as a star schema and return the facts joined to their dimensions."""
    inputs = ("bronze_accounts", "municipalities", "federal_states", "price_levels")
    tables = write_star_schema(
        *[load(spark, data_dir, name) for name in inputs],
        make_scratch_folder(spark, "star"),
    )
    enriched_facts = tables[FACTS].join(
        tables[MUNICIPALITY_DIMENSION], "municipality_key"
    )
    return join_summary(
        enriched_facts, tables[YEAR_DIMENSION], "ano", spread="municipality_key"
    ).select(
        "municipio_id",
        "ano",
        "sector",
        "amount",
        "source_rows",
        "nome",
        "uf",
        "regiao",
        "price_level",
    )


def aggregate_by_size_class(
    silver: DataFrame,
    output_dir: str,
    classes: Sequence[tuple[str, int]] = SIZE_CLASSES,
) -> DataFrame:
    """Write the size class dimension and return the municipality count and total output per year and class."""
    seed_table = create_seed_table(
        silver.sparkSession, classes, ["size_class", "least_pib"]
    )
    dimension = overwrite_table(seed_table, output_dir, SIZE_DIMENSION)
    lower_bound = coalesce(
        *[when(col("pib") >= bound, bound) for _, bound in reversed(classes)]
    ).cast("bigint")
    totals = (
        filter_valid_observations(silver)
        .groupBy("ano", lower_bound.alias("least_pib"))
        .agg(count("*").alias("municipality_count"), F.sum("pib").alias("pib"))
    )
    return totals.join(dimension, "least_pib").select(
        "ano", "size_class", "least_pib", "municipality_count", "pib"
    )


def output_by_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipality count and total farm output per year and size class."""
    return aggregate_by_size_class(
        load(spark, data_dir, "silver_panel"), make_scratch_folder(spark, "classes")
    )


def pivot_by_year(silver: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot to one row per municipality name and one column per year; ``other_rows`` counts rows outside ``years``."""
    year_columns = [
        F.max(when(col("ano") == year, col("pib"))).alias(f"pib_{year}")
        for year in years
    ]
    unmatched_count = count("*") - count_if(col("ano").isin(list(years)))
    return silver.groupBy("municipio").agg(
        *year_columns, unmatched_count.alias("other_rows")
    )


def wide_year_export(
    spark: SparkSession, data_dir: str, years: Sequence[int] = range(2010, 2022)
) -> DataFrame:
    """Export the silver panel to CSV with one column per year, and read the export back."""
    path = join_path(make_scratch_folder(spark, "export"), "panel_by_year")
    pivoted = pivot_by_year(load(spark, data_dir, "silver_panel"), years)
    csv_export(pivoted, path)
    return read_export(spark, path, pivoted.schema)
