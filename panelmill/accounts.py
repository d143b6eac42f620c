"""Raw schema, panel specs and shared transformations for the municipal accounts.

The columns keep their Portuguese names: ``ano`` is the year, ``municipio`` the municipality, ``uf`` the state,
``pib`` GDP and ``vab`` gross value added. In silver and gold, ``pib`` is agricultural value added.
"""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, log, when

from panelmill.functions.cells import cast_measure, cast_period, matches_any_period
from panelmill.functions.numbers import is_finite, is_valid_amount, years_between
from panelmill.operators.totals import consolidate_by_entity, split_for_preaggregation
from panelmill.sources.partitioned import PartitionedTable
from panelmill.spec import PanelSpec

KEY = ["municipio", "ano"]
GROWTH_MEASURES = (
    "pib_municipio double, pib_ano_anterior double, crescimento_percentual double"
)

# Maps each bronze column to its header in the raw CSV files.
RAW_HEADERS = {
    "ano": " Ano",
    "uf": "Sigla da UF",
    "municipio_id": "Cód. do Município",
    "nome_do_municipio": "Nome do Município",
    "vab_agropecuaria": "Valor adicionado bruto da Agropecuária,",
    "vab_industria": "VAB Indústria",
    "vab_servicos": "VAB Serviços",
    "vab_administracao": "VAB Administração",
    "impostos": "Impostos, líquidos",
    "pib_total": "PIB Total",
    "nota": "Nota",
}

# Maps each sector (agriculture, industry, services, public administration) to its bronze value-added column.
SECTOR_COLUMNS = {
    "agropecuaria": "vab_agropecuaria",
    "industria": "vab_industria",
    "servicos": "vab_servicos",
    "administracao": "vab_administracao",
}

# Farm output per municipality name, from the raw files. Dashboards rely on these table and column names.
FARM_OUTPUT = PanelSpec(
    sources={
        "ano": "ano",
        "nome_do_município": "municipio",
        "valor_adicionado_bruto_da_agropecuária": "pib",
    },
    entity=("municipio",),
    period="ano",
    value="pib",
    entity_total="pib_municipio",
    period_total="pib_total_brasil",
    previous="pib_ano_anterior",
    growth="crescimento_percentual",
    entity_table="pib_por_municipio",
    period_table="pib_total_por_ano",
    top_table="top_municipios_por_ano",
    growth_table="crescimento_pib",
)

# The same panel, from the bronze table.
BRONZE_FARM_OUTPUT = replace(
    FARM_OUTPUT,
    sources={"ano": "ano", "nome_do_municipio": "municipio", "vab_agropecuaria": "pib"},
)

# Total GDP from the bronze table. The key includes the state to distinguish municipalities with the same name.
BRONZE_GDP = replace(
    FARM_OUTPUT,
    sources={
        "ano": "ano",
        "uf": "uf",
        "nome_do_municipio": "municipio",
        "pib_total": "pib",
    },
    entity=("uf", "municipio"),
)

# The same panel, from the raw files.
GDP = replace(
    BRONZE_GDP,
    sources={
        "ano": "ano",
        "sigla_da_uf": "uf",
        "nome_do_município": "municipio",
        "pib_total": "pib",
    },
)


def yearly_table(spark: SparkSession, path: str, measures_ddl: str) -> PartitionedTable:
    """Return a table keyed by name and year and partitioned by year; ``measures_ddl`` declares the other columns."""
    return PartitionedTable(
        spark, path, f"municipio string, ano int, {measures_ddl}", KEY, "ano"
    )


def select_valid_amounts(
    bronze: DataFrame,
    amount_cols: Mapping[str, str],
    years: Collection[int] | None = None,
) -> DataFrame:
    """Select the id, year and amounts from bronze rows with a valid year, optionally restricted to ``years``.

    ``amount_cols`` maps output columns to bronze columns. Unparseable, negative and non-finite values become null.
    """
    year = cast_period(col("ano"))
    filtered_df = bronze.where(
        year.isNotNull() if years is None else matches_any_period(col("ano"), years)
    )
    amount_exprs = [
        cast_measure(col(source_col)).alias(name)
        for name, source_col in amount_cols.items()
    ]
    typed_df = filtered_df.select("municipio_id", year.alias("ano"), *amount_exprs)
    return typed_df.withColumns(
        {name: when(is_valid_amount(col(name)), col(name)) for name in amount_cols}
    )


def sum_valid_amounts(
    bronze: DataFrame,
    amount_cols: Mapping[str, str],
    years: Collection[int] | None = None,
    by_id: bool = False,
) -> DataFrame:
    """Sum the output of `select_valid_amounts` by id and year, dropping groups with no valid amounts.

    Jobs aggregate before joining, so a municipality that reports one row per establishment becomes one row per year.
    With ``by_id``, a downstream join on id reuses the aggregation's shuffle, at the cost of up to two extra scans.
    """
    if by_id:
        hot_keys_df, remaining_df = split_for_preaggregation(
            bronze, "municipio_id", "ano"
        )
        amounts_df = select_valid_amounts(remaining_df, amount_cols, years).unionByName(
            sum_valid_amounts(hot_keys_df, amount_cols, years)
        )
        totals_df = consolidate_by_entity(
            amounts_df, "municipio_id", "ano", list(amount_cols)
        )
    else:
        amounts_df = select_valid_amounts(bronze, amount_cols, years)
        totals_df = amounts_df.groupBy("municipio_id", "ano").agg(
            *[F.sum(name).alias(name) for name in amount_cols]
        )
    return totals_df.dropna(how="all", subset=list(amount_cols))


def filter_registered(
    df: DataFrame, municipalities: DataFrame, *attribute_cols: str
) -> DataFrame:
    """Inner join to the official registry on ``municipio_id``, adding the requested registry columns."""
    return df.join(
        municipalities.select("municipio_id", *attribute_cols), "municipio_id"
    )


def pool_unregistered(totals_df: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Sum rows with null or unregistered ids into one null-id row per year. The input must be unique by id and year."""
    registry_df = municipalities.select(
        "municipio_id", lit(True).alias("is_registered")
    )
    flagged_df = totals_df.join(registry_df, "municipio_id", "left")
    registered_id = when(col("is_registered"), col("municipio_id")).alias(
        "municipio_id"
    )
    measure_cols = totals_df.drop("municipio_id", "ano").columns
    return flagged_df.groupBy(registered_id, "ano").agg(
        *[F.sum(name).alias(name) for name in measure_cols]
    )


def filter_valid_observations(silver: DataFrame) -> DataFrame:
    """Keep silver rows that are usable in a time series: non-null municipality and year, and a finite value."""
    return silver.select(*KEY, "pib").where(
        col("municipio").isNotNull() & col("ano").isNotNull() & is_finite(col("pib"))
    )


def filter_positive_observations(silver: DataFrame) -> DataFrame:
    """Keep valid observations with a positive value and add its natural logarithm as ``log_pib``."""
    return (
        filter_valid_observations(silver)
        .where(col("pib") > 0)
        .withColumn("log_pib", log("pib"))
    )


def series_window() -> WindowSpec:
    """Return a per-municipality window ordered by year. Silver keys are unique, so each year has at most one row."""
    return Window.partitionBy("municipio").orderBy("ano")


def year_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-municipality window from ``start`` to ``end`` calendar years relative to the current row."""
    return (
        Window.partitionBy("municipio")
        .orderBy(col("ano").cast("bigint"))
        .rangeBetween(start, end)
    )


def previous_year_value(column: str) -> Column:
    """Return the municipality's value of ``column`` in the previous calendar year, or null if that year is missing."""
    is_consecutive = years_between(lag("ano").over(series_window()), col("ano")) == 1
    return when(is_consecutive, lag(column).over(series_window()))


def next_year_value(column: str) -> Column:
    """Return the municipality's value of ``column`` in the next calendar year, or null if that year is missing."""
    is_consecutive = years_between(col("ano"), lead("ano").over(series_window())) == 1
    return when(is_consecutive, lead(column).over(series_window()))
