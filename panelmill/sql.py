"""SQL fragments shared by the jobs' reference queries.

Each package's ``sql`` module defines its jobs' expected output in plain DuckDB SQL over views of the input tables.
The queries deliberately ignore scalability: they are short, independent references that the jobs are tested against.
"""

SECTOR_NAMES = ("agropecuaria", "industria", "servicos", "administracao")
NUMBER_PATTERN = r"([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)"


def clean_name_sql(cell: str) -> str:
    """Return SQL that trims and uppercases a raw name, treating an empty string as null."""
    return f"upper(trim(nullif({cell}, ''), ' '))"


def parse_year_sql(cell: str) -> str:
    """Return SQL that parses a raw value as an integer year."""
    return (
        rf"TRY_CAST(regexp_extract({cell}, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER)"
    )


def amount_of(cell: str) -> str:
    """Return SQL that parses a raw value as a double."""
    return rf"TRY_CAST(regexp_extract({cell}, '^\s*{NUMBER_PATTERN}\s*$', 1) AS DOUBLE)"


def valid_amount_sql(cell: str) -> str:
    """Return SQL that parses a raw value as a double, or null unless it is finite and non-negative."""
    return f"CASE WHEN isfinite({amount_of(cell)}) AND {amount_of(cell)} >= 0 THEN {amount_of(cell)} END"


def ranking_sql(panel_sql: str, entity: str = "municipio") -> str:
    """Return a query that ranks a panel's rows within each year by descending ``pib``."""
    tiebreakers = ", ".join(f"{name} NULLS FIRST" for name in entity.split(", "))
    return f"""
    SELECT {entity}, ano, pib AS pib_municipio,
           row_number() OVER (PARTITION BY ano ORDER BY pib DESC, {tiebreakers})::INTEGER AS rank
    FROM ({panel_sql})"""


def growth_sql(panel_sql: str, entity: str = "municipio") -> str:
    """Return a query for each entity's percentage growth since its previous available year."""
    return f"""
    SELECT {entity}, ano, pib AS pib_municipio,
           lag(pib) OVER (PARTITION BY {entity} ORDER BY ano NULLS FIRST) AS pib_ano_anterior,
           (pib - pib_ano_anterior) / nullif(pib_ano_anterior, 0) * 100 AS crescimento_percentual
    FROM ({panel_sql}) QUALIFY pib_ano_anterior IS NOT NULL"""


STORED_SILVER = "SELECT municipio, ano, pib FROM silver_panel"

OBSERVATIONS = (
    f"{STORED_SILVER} WHERE municipio IS NOT NULL AND ano IS NOT NULL AND isfinite(pib)"
)

TYPED_ROWS = f"""
SELECT row_id, {clean_name_sql("nome_do_municipio")} AS municipio, {parse_year_sql("ano")} AS ano,
       {amount_of("vab_agropecuaria")} AS pib
FROM bronze_accounts"""

FARM_PANEL = f"SELECT municipio, ano, sum(pib) AS pib FROM ({TYPED_ROWS}) WHERE pib >= 0 GROUP BY ALL"

VALID_AMOUNTS = f"""
SELECT municipio_id, {parse_year_sql("ano")} AS ano, {valid_amount_sql("pib_total")} AS gdp,
       {", ".join(f"{valid_amount_sql(f'vab_{sector}')} AS {sector}" for sector in SECTOR_NAMES)}
FROM bronze_accounts WHERE {parse_year_sql("ano")} IS NOT NULL"""

SECTOR_AMOUNTS = f"""
SELECT municipio_id, ano, sector, amount
FROM (UNPIVOT ({VALID_AMOUNTS}) ON {", ".join(SECTOR_NAMES)} INTO NAME sector VALUE amount)"""

VALID_REVISIONS = """
SELECT DISTINCT * FROM panel_revisions
WHERE change_kind = 'delete' OR (change_kind = 'upsert' AND isfinite(pib) AND pib >= 0)"""

REVISED_PANEL = f"""
WITH winners AS (
    FROM ({VALID_REVISIONS})
    QUALIFY row_number() OVER (PARTITION BY municipio, ano ORDER BY published_at DESC, revision_id DESC) = 1)
SELECT municipio, ano, pib, revision_id FROM winners WHERE change_kind = 'upsert'
UNION ALL
SELECT municipio, ano, pib, NULL FROM silver_panel ANTI JOIN winners USING (municipio, ano)"""
