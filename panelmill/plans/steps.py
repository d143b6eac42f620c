"""Standalone pipeline steps, for tracing the lineage of a value and for testing a source or sink.

The cleaning steps return row-level farm output. The later steps run on total GDP by state and name, which
provides a second panel with a two-column entity key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelmill.accounts import (
    BRONZE_FARM_OUTPUT,
    BRONZE_GDP,
    FARM_OUTPUT,
    GDP,
    RAW_HEADERS,
)
from panelmill.functions.cells import cast_measure, cast_period, normalize_entity
from panelmill.operators.cleanse import (
    build_silver,
    filter_non_negative,
    normalize_headers,
    rename_columns,
    typed_columns,
)
from panelmill.operators.growth import (
    filter_has_previous,
    period_growth,
    with_previous_value,
    with_growth,
)
from panelmill.operators.profile import preview_table, profile_table
from panelmill.operators.ranking import rank_in_period, top_n_per_period
from panelmill.operators.totals import (
    consolidate_panel,
    entity_period_totals,
    sort_by_period,
)
from panelmill.plans.gold import (
    build_gold,
    entity_table,
    municipality_growth,
    municipality_totals,
    period_table,
    union_gold_tables,
    write_gold,
    top_table,
)
from panelmill.plans.publish import publish_warehouse, read_published
from panelmill.plans.refresh import run_pipeline, scratch_layers
from panelmill.plans.silver import land_accounts, with_raw_headers
from panelmill.sources.csv import EXPORT_READ_OPTIONS, csv_scan
from panelmill.sources.files import join_path
from panelmill.sources.lake import load, parquet_overwrite, overwrite_table, read_table
from panelmill.sources.scratch import materialize, make_scratch_folder
from panelmill.sources.warehouse import (
    overwrite_jdbc_table,
    read_jdbc_table,
    scratch_warehouse,
)


def accounts_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the accounts through raw CSV files, reading them back with schema inference."""
    path = land_accounts(
        load(spark, data_dir, "bronze_accounts"), make_scratch_folder(spark, "csv")
    )
    column_mapping = {header: name for name, header in RAW_HEADERS.items()}
    return rename_columns(csv_scan(spark, path, **EXPORT_READ_OPTIONS), column_mapping)


def accounts_with_normalized_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the raw headers and select the three source columns that silver requires."""
    raw = with_raw_headers(load(spark, data_dir, "bronze_accounts"))
    return normalize_headers(raw, required=FARM_OUTPUT.sources).select(
        *FARM_OUTPUT.sources
    )


def accounts_with_panel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with the municipality name and farm amount columns renamed to match silver."""
    return rename_columns(
        load(spark, data_dir, "bronze_accounts"), BRONZE_FARM_OUTPUT.sources
    )


def typed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw year with its parsed integer value."""
    bronze = load(spark, data_dir, "bronze_accounts")
    return bronze.select(
        "row_id", col("ano").alias("raw_ano"), cast_period(col("ano")).alias("ano")
    )


def typed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw farm amount with its parsed numeric value."""
    bronze = load(spark, data_dir, "bronze_accounts")
    return bronze.select(
        "row_id", "vab_agropecuaria", cast_measure(col("vab_agropecuaria")).alias("pib")
    )


def cleaned_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw municipality name with its normalised form."""
    bronze = load(spark, data_dir, "bronze_accounts")
    return bronze.select(
        "row_id",
        "nome_do_municipio",
        normalize_entity(col("nome_do_municipio")).alias("municipio"),
    )


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows with a non-negative amount, which feed the farm panel."""
    typed_df = load(spark, data_dir, "bronze_accounts").select(
        "row_id", *typed_columns(BRONZE_FARM_OUTPUT)
    )
    return filter_non_negative(typed_df, "pib")


def farm_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the valid rows by municipality name and year."""
    return consolidate_panel(valid_rows(spark, data_dir), "municipio", "ano", "pib")


def stored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored silver panel, the input of the gold job."""
    return load(spark, data_dir, "silver_panel")


def overwritten_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the stored silver panel with the panel built from the accounts, and return the result."""
    path = join_path(make_scratch_folder(spark, "silver"), "silver")
    parquet_overwrite(stored_silver(spark, data_dir), path)
    return parquet_overwrite(farm_panel(spark, data_dir), path)


def silver_in_year_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the silver panel by year and municipality name, with null years first."""
    return sort_by_period(stored_silver(spark, data_dir), "ano", then_by="municipio")


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the silver panel, ordered by key."""
    _, first_rows = preview_table(
        stored_silver(spark, data_dir), order_by=FARM_OUTPUT.key
    )
    return first_rows


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and value range of each column in the silver panel."""
    return profile_table(stored_silver(spark, data_dir))


def silver_with_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous value for the same municipality name to each silver row."""
    return with_previous_value(
        stored_silver(spark, data_dir), "municipio", "ano", "pib", FARM_OUTPUT.previous
    )


def silver_with_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows that have a previous value to use as a growth baseline."""
    return filter_has_previous(
        silver_with_previous(spark, data_dir), FARM_OUTPUT.previous
    )


def silver_with_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the percent change to each silver row; it is null when the previous value is missing or zero."""
    silver = stored_silver(spark, data_dir)
    return with_growth(
        silver, "municipio", "ano", "pib", FARM_OUTPUT.previous, FARM_OUTPUT.growth
    )


def totals_as_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the municipality totals through a gold table stored as ORC instead of Parquet."""
    totals = municipality_totals(spark, data_dir)
    return overwrite_table(
        totals,
        make_scratch_folder(spark, "gold"),
        FARM_OUTPUT.entity_table,
        table_format="orc",
    )


def stored_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the growth table to a gold folder and read it back as the publish job would."""
    gold_dir = make_scratch_folder(spark, "gold")
    overwrite_table(
        municipality_growth(spark, data_dir), gold_dir, FARM_OUTPUT.growth_table
    )
    return read_table(spark, gold_dir, FARM_OUTPUT.growth_table)


def totals_from_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the municipality totals through a JDBC table in the scratch warehouse."""
    with scratch_warehouse(spark) as warehouse:
        overwrite_jdbc_table(
            municipality_totals(spark, data_dir), warehouse, FARM_OUTPUT.entity_table
        )
        return materialize(
            read_jdbc_table(
                spark,
                warehouse,
                FARM_OUTPUT.entity_table,
                ["ano", FARM_OUTPUT.entity_total],
            )
        )


def gdp_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver panel of total GDP by state, municipality name and year."""
    return build_silver(load(spark, data_dir, "bronze_accounts"), BRONZE_GDP)


def _gdp_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_table(gdp_panel(spark, data_dir), BRONZE_GDP, unique=True)


def _gdp_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_non_negative(
        load(spark, data_dir, "bronze_accounts").select(typed_columns(BRONZE_GDP)),
        "pib",
    )


def national_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national GDP per year."""
    return period_table(
        _gdp_rows(spark, data_dir).withColumnRenamed("pib", BRONZE_GDP.entity_total),
        BRONZE_GDP,
    )


def state_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum GDP by year and state, using the state recorded in the raw rows."""
    return entity_period_totals(
        _gdp_rows(spark, data_dir), "uf", "ano", "pib", "pib_uf"
    )


def state_gdp_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's percent GDP growth since its previous observed year."""
    return period_growth(
        state_gdp(spark, data_dir),
        "uf",
        "ano",
        "pib_uf",
        BRONZE_GDP.previous,
        BRONZE_GDP.growth,
    )


def gdp_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all municipalities by GDP within each year."""
    return rank_in_period(gdp_panel(spark, data_dir), BRONZE_GDP.entity, "ano", "pib")


def gdp_top_ranks(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Return the top ``n`` rows of each year's GDP ranking. The rank filter avoids sorting the remaining rows."""
    return top_n_per_period(
        gdp_panel(spark, data_dir), BRONZE_GDP.entity, "ano", "pib", n
    )


def top_municipalities_by_gdp(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` municipalities by GDP in each year."""
    return top_table(_gdp_totals(spark, data_dir), BRONZE_GDP, n)


def gdp_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the GDP panel's four gold tables."""
    return union_gold_tables(
        build_gold(gdp_panel(spark, data_dir), BRONZE_GDP, unique=True), BRONZE_GDP
    )


def published_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the GDP gold tables to the scratch warehouse, read them back and return their union."""
    gold_dir = make_scratch_folder(spark, "gold")
    write_gold(gdp_panel(spark, data_dir), gold_dir, BRONZE_GDP, unique=True)
    with scratch_warehouse(spark) as warehouse:
        publish_warehouse(spark, gold_dir, BRONZE_GDP.gold_tables, warehouse)
        return materialize(
            union_gold_tables(read_published(spark, warehouse, BRONZE_GDP), BRONZE_GDP)
        )


def refreshed_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the GDP pipeline from raw CSV files to the lake and return the union of its gold tables."""
    layers = scratch_layers(spark, data_dir)
    run_pipeline(spark, GDP, layers)
    return union_gold_tables(
        {name: read_table(spark, layers.gold, name) for name in GDP.gold_tables}, GDP
    )
