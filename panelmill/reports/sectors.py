"""Reports on the four sectors of the economy."""

from collections.abc import Collection, Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    greatest,
    lit,
    try_divide,
    when,
)

from panelmill.accounts import SECTOR_COLUMNS, filter_registered, sum_valid_amounts
from panelmill.functions.numbers import sum_or_zero
from panelmill.operators.joins import join_summary
from panelmill.sources.lake import load
from panelmill.sources.scratch import materialize


def _sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(add, columns)


def aggregate_by_sector(
    bronze: DataFrame, years: Collection[int] | None = None
) -> DataFrame:
    """Sum each sector per id and year (0 if it has no valid values), keeping rows with positive ``value_added``."""
    totals = sum_valid_amounts(
        bronze.where(col("municipio_id").isNotNull()), SECTOR_COLUMNS, years
    ).fillna(0.0, list(SECTOR_COLUMNS))
    return totals.withColumn(
        "value_added", _sum_columns(map(col, SECTOR_COLUMNS))
    ).where(col("value_added") > 0)


def find_specialization(bronze: DataFrame) -> DataFrame:
    """Return the leading sector, its share and location quotient, and the Herfindahl index per id and year.

    Ties are broken by sector order in `SECTOR_COLUMNS`.
    """
    sector_totals = materialize(aggregate_by_sector(bronze))
    national_shares = array(
        *[F.sum(sector) / F.sum("value_added") for sector in SECTOR_COLUMNS]
    )
    shares_by_year = sector_totals.groupBy("ano").agg(
        national_shares.alias("national_shares")
    )

    leading_amount = greatest(*SECTOR_COLUMNS)
    value_added = col("value_added")
    leading_index = (array_position(array(*SECTOR_COLUMNS), leading_amount) - 1).cast(
        "int"
    )
    return join_summary(
        sector_totals, shares_by_year, "ano", spread="municipio_id"
    ).select(
        "municipio_id",
        "ano",
        value_added,
        get(lit(list(SECTOR_COLUMNS)), leading_index).alias("leading_sector"),
        (leading_amount / value_added).alias("leading_share"),
        try_divide(
            leading_amount / value_added, get("national_shares", leading_index)
        ).alias("location_quotient"),
        _sum_columns(
            (col(sector) / value_added) ** 2 for sector in SECTOR_COLUMNS
        ).alias("herfindahl"),
    )


def sector_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each municipality's leading sector and its specialization relative to the country."""
    return find_specialization(load(spark, data_dir, "bronze_accounts"))


def decompose_shift_share(
    bronze: DataFrame, municipalities: DataFrame, base_year: int, final_year: int
) -> DataFrame:
    """Decompose the change in output per state and sector into three additive effects.

    The national effect is growth at the economy-wide rate, the sector effect comes from the sector's deviation from
    that rate, and the local effect is the residual. All are null for a sector that had no output in the base year.
    """
    sector_totals = filter_registered(
        sum_valid_amounts(bronze, SECTOR_COLUMNS, [base_year, final_year]),
        municipalities,
        "uf",
    )
    amounts = sector_totals.unpivot(
        ["uf", "ano"], list(SECTOR_COLUMNS), "sector", "amount"
    ).dropna(subset="amount")
    state_totals = materialize(
        amounts.groupBy("uf", "sector").agg(
            sum_or_zero(when(col("ano") == base_year, col("amount"))).alias(
                "base_amount"
            ),
            sum_or_zero(when(col("ano") == final_year, col("amount"))).alias(
                "final_amount"
            ),
        )
    )
    base = col("base_amount")
    final = col("final_amount")
    growth_rate = try_divide(F.sum(final), F.sum(base)) - 1
    sector_rate = col("sector_rate")
    national_rate = when(
        sector_rate.isNotNull(), state_totals.agg(growth_rate).scalar()
    )
    return state_totals.join(
        state_totals.groupBy("sector").agg(growth_rate.alias("sector_rate")), "sector"
    ).select(
        *state_totals.columns,
        (base * national_rate).alias("national_effect"),
        (base * (sector_rate - national_rate)).alias("sector_effect"),
        (final - base * (1 + sector_rate)).alias("local_effect"),
    )


def shift_share(
    spark: SparkSession, data_dir: str, base_year: int = 2010, final_year: int = 2021
) -> DataFrame:
    """Report growth per state and sector, split into national, sector and local effects."""
    bronze = load(spark, data_dir, "bronze_accounts")
    municipalities = load(spark, data_dir, "municipalities")
    return decompose_shift_share(bronze, municipalities, base_year, final_year)
