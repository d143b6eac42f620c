"""The four gold tables: entity totals, period totals, top N per period and growth."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelmill.accounts import BRONZE_GDP, FARM_OUTPUT
from panelmill.errors import reported
from panelmill.operators.cleanse import build_silver
from panelmill.operators.growth import period_growth
from panelmill.operators.profile import profile_table
from panelmill.operators.ranking import RANK, top_n_per_period
from panelmill.operators.totals import entity_period_totals, period_totals
from panelmill.sources.files import join_path
from panelmill.sources.lake import input_path, load, read_parquet, overwrite_table
from panelmill.sources.scratch import make_scratch_folder
from panelmill.spec import PanelSpec

STATISTICS_TABLE = "table_statistics"

Tables = Mapping[str, DataFrame]


def entity_table(silver: DataFrame, spec: PanelSpec, unique: bool = False) -> DataFrame:
    """Aggregate totals by entity and period. Set ``unique`` to skip the shuffle if silver has no duplicate keys."""
    if unique:
        return silver.select(*spec.key, col(spec.value).alias(spec.entity_total))
    return entity_period_totals(
        silver, spec.entity, spec.period, spec.value, spec.entity_total, spec.decimals
    )


def period_table(totals: DataFrame, spec: PanelSpec) -> DataFrame:
    """Sum the entity totals for each period."""
    return period_totals(
        totals, spec.period, spec.entity_total, spec.period_total, spec.decimals
    )


def top_table(totals: DataFrame, spec: PanelSpec, n: int = 10) -> DataFrame:
    """Return the top ``n`` entities by total in each period."""
    return top_n_per_period(totals, spec.entity, spec.period, spec.entity_total, n)


def growth_table(totals: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute the growth of each entity total relative to the entity's previous observation."""
    return period_growth(
        totals, spec.entity, spec.period, spec.entity_total, spec.previous, spec.growth
    )


def _build_derived_tables(totals: DataFrame, spec: PanelSpec, n: int) -> Tables:
    return {
        spec.period_table: period_table(totals, spec),
        spec.top_table: top_table(totals, spec, n),
        spec.growth_table: growth_table(totals, spec),
    }


def build_gold(
    silver: DataFrame, spec: PanelSpec, n: int = 10, unique: bool = False
) -> Tables:
    """Build the four gold tables, keyed by name, without writing them."""
    totals = entity_table(silver, spec, unique)
    return {spec.entity_table: totals, **_build_derived_tables(totals, spec, n)}


def write_gold(
    silver: DataFrame,
    gold_dir: str,
    spec: PanelSpec,
    table_format: str = "parquet",
    n: int = 10,
    unique: bool = False,
    guard: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
) -> Tables:
    """Overwrite the four gold tables and return them as read back from storage.

    The entity table is written first and the other three are derived from it, so silver is read once. ``guard`` is
    called with each table's name and DataFrame and can add assertions to the write. The first failed write aborts the
    job with an error naming the table. Earlier tables stay updated; that table and later ones keep their old version.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        with reported(f"writing {name}"):
            return overwrite_table(guard(name, df), gold_dir, name, table_format)

    totals = write_table(spec.entity_table, entity_table(silver, spec, unique))
    derived = {
        name: write_table(name, df)
        for name, df in _build_derived_tables(totals, spec, n).items()
    }
    return {spec.entity_table: totals, **derived}


def run_gold(
    spark: SparkSession,
    silver_path: str,
    gold_dir: str,
    spec: PanelSpec = FARM_OUTPUT,
    table_format: str = "parquet",
    n: int = 10,
    unique: bool = False,
) -> Tables:
    """Read a silver table and overwrite the gold tables from it; see `write_gold`."""
    return write_gold(
        read_parquet(spark, silver_path), gold_dir, spec, table_format, n, unique
    )


def union_tables(tables: Tables, label: str = "gold_table") -> DataFrame:
    """Union tables by column name, adding the source table name as column ``label``; missing columns are null."""
    labelled_dfs = [
        df.select(lit(name).alias(label), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def union_gold_tables(tables: Tables, spec: PanelSpec) -> DataFrame:
    """Union the four gold tables, renaming the entity and period totals to the silver value column."""
    column_mapping = {spec.entity_total: spec.value, spec.period_total: spec.value}
    unioned = union_tables(
        {name: df.withColumnsRenamed(column_mapping) for name, df in tables.items()}
    )
    return unioned.select(
        "gold_table", *spec.key, spec.value, RANK, spec.previous, spec.growth
    )


def write_statistics(
    tables: Tables, gold_dir: str, table_format: str = "parquet"
) -> DataFrame:
    """Profile the gold tables and write the results to a statistics table in ``gold_dir``."""
    statistics = union_tables({name: profile_table(df) for name, df in tables.items()})
    return overwrite_table(statistics, gold_dir, STATISTICS_TABLE, table_format)


def write_scratch_gold(spark: SparkSession, data_dir: str) -> tuple[str, Tables]:
    """Write the gold tables of the input silver panel to a new scratch folder; return the folder and the tables."""
    gold_dir = join_path(make_scratch_folder(spark, "gold"), "gold")
    return gold_dir, run_gold(
        spark, input_path(data_dir, "silver_panel"), gold_dir, unique=True
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the gold tables from the silver panel, and return their union."""
    _, tables = write_scratch_gold(spark, data_dir)
    return union_gold_tables(tables, FARM_OUTPUT)


def gold_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold tables, then write and return their statistics: row counts, null counts and column ranges."""
    gold_dir, tables = write_scratch_gold(spark, data_dir)
    return write_statistics(tables, gold_dir)


def municipality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold entity table from the silver panel."""
    return entity_table(load(spark, data_dir, "silver_panel"), FARM_OUTPUT, unique=True)


def national_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national farm output per year, sorted by year with nulls first."""
    return period_table(municipality_totals(spark, data_dir), FARM_OUTPUT)


def top_municipalities_by_year(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` municipalities by farm output in each year."""
    return top_table(municipality_totals(spark, data_dir), FARM_OUTPUT, n)


def municipality_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's percent growth since its previous observation, without annualising across gaps."""
    return growth_table(municipality_totals(spark, data_dir), FARM_OUTPUT)


def growth_by_state_and_name(
    spark: SparkSession, data_dir: str, spec: PanelSpec = BRONZE_GDP
) -> DataFrame:
    """Compute growth from the bronze accounts for any key and measure; defaults to total GDP by state and name."""
    # Sorting is fastest when the first column resolves most comparisons, so put the high-cardinality name before state.
    reversed_key_spec = replace(spec, entity=spec.entity[::-1])
    silver = build_silver(
        load(spark, data_dir, "bronze_accounts"), reversed_key_spec, by_entity=True
    )
    return growth_table(entity_table(silver, spec, unique=True), reversed_key_spec)
