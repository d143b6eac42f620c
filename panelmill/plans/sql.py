"""DuckDB reference queries for the expected output of the layer jobs; see `panelmill.sql`."""

from panelmill.sql import (
    FARM_PANEL,
    NUMBER_PATTERN,
    OBSERVATIONS,
    SECTOR_AMOUNTS,
    STORED_SILVER,
    TYPED_ROWS,
    amount_of,
    growth_sql,
    clean_name_sql,
    ranking_sql,
    parse_year_sql,
)


def gold_sql(panel: str, entity: str = "municipio") -> str:
    """Build a query for the union of a panel's four gold tables."""
    return f"""
    WITH panel AS MATERIALIZED ({panel})
    SELECT gold_table, {entity}, ano, pib_municipio AS pib, rank, pib_ano_anterior, crescimento_percentual FROM (
        SELECT 'pib_por_municipio' AS gold_table, {entity}, ano, pib AS pib_municipio FROM panel
        UNION ALL BY NAME
        SELECT 'pib_total_por_ano' AS gold_table, ano, sum(pib) AS pib_municipio FROM panel GROUP BY ano
        UNION ALL BY NAME
        SELECT 'top_municipios_por_ano' AS gold_table, * FROM ({ranking_sql("FROM panel", entity)}) WHERE rank <= 10
        UNION ALL BY NAME
        SELECT 'crescimento_pib' AS gold_table, * FROM ({growth_sql("FROM panel", entity)}))"""


def _control_totals_sql(panel: str) -> str:
    return f"""
    SELECT t.gold_table, publish_order, count(g.gold_table) AS row_count, sum(pib) AS pib_sum,
           max(length(municipio))::INTEGER AS longest_name
    FROM (VALUES ('crescimento_pib', 1), ('pib_por_municipio', 2), ('pib_total_por_ano', 3),
                 ('top_municipios_por_ano', 4)) t(gold_table, publish_order)
    LEFT JOIN ({gold_sql(panel)}) g ON g.gold_table = t.gold_table GROUP BY ALL"""


def _profile_sql(source_sql: str, columns: str) -> str:
    def build_column_stats_sql(column: str) -> str:
        numeric_expr, text_expr = (
            ("NULL", column) if column == "municipio" else (column, "NULL")
        )
        return f"""
        SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
               min({numeric_expr})::DOUBLE AS min_number, max({numeric_expr})::DOUBLE AS max_number,
               min({text_expr})::VARCHAR AS min_text, max({text_expr})::VARCHAR AS max_text
        FROM ({source_sql})"""

    return " UNION ALL ".join(map(build_column_stats_sql, columns.split(", ")))


SILVER_FROM_ACCOUNTS = FARM_PANEL
SILVER_AS_STORED = STORED_SILVER

SILVER_WITH_RELOADED_YEARS = f"""
{STORED_SILVER} WHERE ano IS NULL OR ano NOT IN (2020, 2021)
UNION ALL FROM ({FARM_PANEL}) WHERE ano IN (2020, 2021)"""

MUNICIPALITY_TOTALS = "SELECT municipio, ano, pib AS pib_municipio FROM silver_panel"
NATIONAL_TOTALS = "SELECT ano, sum(pib) AS pib_total_brasil FROM silver_panel GROUP BY ano ORDER BY ano NULLS FIRST"
YEARLY_TOP_TEN = f"FROM ({ranking_sql(STORED_SILVER)}) WHERE rank <= 10"
MUNICIPALITY_GROWTH = growth_sql(STORED_SILVER)
GOLD_FROM_SILVER = gold_sql(STORED_SILVER)
GOLD_FROM_ACCOUNTS = gold_sql(FARM_PANEL)

GOLD_AFTER_A_FAILED_THIRD_WRITE = f"""
FROM ({GOLD_FROM_ACCOUNTS}) WHERE gold_table IN ('pib_por_municipio', 'pib_total_por_ano')
UNION ALL FROM ({GOLD_FROM_SILVER}) WHERE gold_table IN ('top_municipios_por_ano', 'crescimento_pib')"""

GOLD_STATISTICS = f"""
SELECT 'pib_por_municipio' AS gold_table, * FROM ({_profile_sql(MUNICIPALITY_TOTALS, "municipio, ano, pib_municipio")})
UNION ALL SELECT 'pib_total_por_ano', * FROM ({_profile_sql(NATIONAL_TOTALS, "ano, pib_total_brasil")})
UNION ALL SELECT 'top_municipios_por_ano', * FROM ({_profile_sql(YEARLY_TOP_TEN, "municipio, ano, pib_municipio, rank")})
UNION ALL SELECT 'crescimento_pib', *
FROM ({_profile_sql(MUNICIPALITY_GROWTH, "municipio, ano, pib_municipio, pib_ano_anterior, crescimento_percentual")})"""

WAREHOUSE_CONTROL_TOTALS = _control_totals_sql(STORED_SILVER)

WAREHOUSE_AFTER_EACH_ATTEMPT = f"""
WITH old AS ({WAREHOUSE_CONTROL_TOTALS}), new AS ({_control_totals_sql(FARM_PANEL)})
SELECT 1 AS attempt, gold_table, 'old' AS edition, row_count, pib_sum FROM old WHERE publish_order > 2
UNION ALL SELECT 1, gold_table, 'new', row_count, pib_sum FROM new WHERE publish_order <= 2
UNION ALL SELECT 2, gold_table, 'new', row_count, pib_sum FROM new"""

AUDITED_TOTALS = f"""
WITH old AS (SELECT ano, sum(pib) AS old_total FROM silver_panel GROUP BY ano),
new AS (SELECT ano, sum(pib) AS new_total FROM ({FARM_PANEL}) GROUP BY ano)
SELECT coalesce(old.ano, new.ano) AS ano, old_total, new_total,
       (new_total - old_total) / nullif(old_total, 0) * 100 AS change_percent,
       CASE WHEN old_total IS NULL THEN 'new' WHEN new_total IS NULL THEN 'lost'
            WHEN new_total = old_total THEN 'steady'
            WHEN isfinite(old_total) AND abs(new_total - old_total) <= 0.05 * old_total THEN 'steady'
            ELSE 'moved' END AS verdict
FROM old FULL JOIN new ON old.ano IS NOT DISTINCT FROM new.ano"""

GDP_PANEL = f"""
SELECT {clean_name_sql("uf")} AS uf, {clean_name_sql("nome_do_municipio")} AS municipio, {parse_year_sql("ano")} AS ano,
       sum({amount_of("pib_total")}) AS pib
FROM bronze_accounts WHERE {amount_of("pib_total")} >= 0 GROUP BY ALL"""

GDP_GROWTH = growth_sql(GDP_PANEL, "uf, municipio")
GDP_GOLD = gold_sql(GDP_PANEL, "uf, municipio")
GDP_RANKING = f"SELECT uf, municipio, ano, pib_municipio AS pib, rank FROM ({ranking_sql(GDP_PANEL, 'uf, municipio')})"
GDP_TOP_1000 = f"{GDP_RANKING} WHERE rank <= 1000"
GDP_TOP_TEN = f"FROM ({ranking_sql(GDP_PANEL, 'uf, municipio')}) WHERE rank <= 10"
NATIONAL_GDP = f"SELECT ano, sum(pib) AS pib_total_brasil FROM ({GDP_PANEL}) GROUP BY ano ORDER BY ano NULLS FIRST"
STATE_GDP = f"SELECT uf, ano, sum(pib) AS pib_uf FROM ({GDP_PANEL}) GROUP BY ALL"

STATE_GDP_GROWTH = f"""
SELECT uf, ano, pib_municipio AS pib_uf, pib_ano_anterior, crescimento_percentual
FROM ({growth_sql(f"SELECT uf, ano, pib_uf AS pib FROM ({STATE_GDP})", "uf")})"""

ACCOUNTS_WITH_NORMALIZED_HEADERS = """
SELECT ano, nome_do_municipio AS "nome_do_município", vab_agropecuaria AS "valor_adicionado_bruto_da_agropecuária"
FROM bronze_accounts"""

ACCOUNTS_WITH_PANEL_NAMES = """
SELECT * RENAME (nome_do_municipio AS municipio, vab_agropecuaria AS pib) FROM bronze_accounts"""

CLEANED_NAMES = """
SELECT row_id, nome_do_municipio, upper(trim(nome_do_municipio, ' ')) AS municipio FROM bronze_accounts"""

TYPED_YEARS = f"SELECT row_id, ano AS raw_ano, {parse_year_sql('ano')} AS ano FROM bronze_accounts"
TYPED_AMOUNTS = f"SELECT row_id, vab_agropecuaria, {amount_of('vab_agropecuaria')} AS pib FROM bronze_accounts"
VALID_ROWS = f"FROM ({TYPED_ROWS}) WHERE pib >= 0"
SILVER_IN_YEAR_ORDER = (
    f"{STORED_SILVER} ORDER BY ano NULLS FIRST, municipio NULLS FIRST"
)
SILVER_PREVIEW = (
    f"{STORED_SILVER} ORDER BY municipio NULLS FIRST, ano NULLS FIRST LIMIT 5"
)
SILVER_PROFILE = _profile_sql(STORED_SILVER, "municipio, ano, pib")

SILVER_WITH_PREVIOUS = """
SELECT *, lag(pib) OVER (PARTITION BY municipio ORDER BY ano NULLS FIRST) AS pib_ano_anterior FROM silver_panel"""

SILVER_WITH_BASE = f"{SILVER_WITH_PREVIOUS} QUALIFY pib_ano_anterior >= 0"

SILVER_WITH_CHANGE = f"""
SELECT *, (pib - pib_ano_anterior) / nullif(pib_ano_anterior, 0) * 100 AS crescimento_percentual
FROM ({SILVER_WITH_PREVIOUS})"""

_DELIVERY_CTES = r"""
all_lines AS (
    SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           regexp_matches(line_text, '\S') AS is_filled,
           regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1) AS parts
    FROM csv_lines),
lines AS (FROM all_lines WHERE is_header OR is_filled),
all_fields AS (
    SELECT file_id, line_no, is_header, is_filled, field_no::INTEGER AS field_no,
           CASE WHEN part LIKE '"%"' THEN replace(part[2:-2], '""', '"') ELSE part END AS field
    FROM (SELECT *, unnest(parts) AS part, generate_subscripts(parts, 1) AS field_no FROM all_lines)),
fields AS (FROM all_fields WHERE is_header OR is_filled),
headers AS (
    SELECT file_id, field_no, field AS raw_name,
           replace(replace(lower(regexp_replace(field, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_'), ',', '')
               AS column_name,
           count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
    FROM fields WHERE is_header),
files AS (
    SELECT file_id, count(*) AS width, count(DISTINCT column_name) FILTER (collides)::INTEGER AS colliding_names,
           concat_ws(',',
               if(bool_or(column_name = 'ano'), NULL, 'ano'),
               if(bool_or(column_name = 'nome_do_município'), NULL, 'nome_do_município'),
               if(bool_or(column_name = 'valor_adicionado_bruto_da_agropecuária'), NULL,
                  'valor_adicionado_bruto_da_agropecuária')) AS missing_columns,
           missing_columns = '' AND colliding_names = 0 AS accepted
    FROM headers GROUP BY file_id)"""

DELIVERY_HEADERS = f"WITH {_DELIVERY_CTES} FROM headers"

LANDED_CELLS = f"""
WITH {_DELIVERY_CTES}
SELECT file_id, line_no, field_no, column_name, field AS cell_text
FROM all_fields LEFT JOIN headers USING (file_id, field_no) WHERE NOT is_header AND field <> ''"""

DELIVERY_COLUMN_TYPES = rf"""
WITH {_DELIVERY_CTES},
cells AS (
    SELECT file_id, field_no, trim(field, ' ') AS cell, regexp_full_match(cell, '[+-]?\d+') AS whole
    FROM fields WHERE NOT is_header AND field <> '')
SELECT file_id, field_no,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(whole AND TRY_CAST(cell AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '{NUMBER_PATTERN}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS filled_count
FROM headers LEFT JOIN cells USING (file_id, field_no) GROUP BY file_id, field_no"""

DELIVERY_VALIDATION_RESULTS = f"""
WITH {_DELIVERY_CTES}
SELECT file_id, accepted, missing_columns, colliding_names, count(parts) AS data_lines,
       count(*) FILTER (len(parts) < width) AS short_lines, count(*) FILTER (len(parts) > width) AS long_lines
FROM files LEFT JOIN (FROM lines WHERE NOT is_header) USING (file_id) GROUP BY ALL"""

SILVER_FROM_DELIVERIES = f"""
WITH {_DELIVERY_CTES},
records AS (
    SELECT max(field) FILTER (column_name = 'ano') AS year_cell,
           max(field) FILTER (column_name = 'nome_do_município') AS name_cell,
           max(field) FILTER (column_name = 'valor_adicionado_bruto_da_agropecuária') AS amount_cell
    FROM fields JOIN headers USING (file_id, field_no) JOIN files USING (file_id)
    WHERE accepted AND NOT is_header GROUP BY file_id, line_no)
SELECT {clean_name_sql("name_cell")} AS municipio, {parse_year_sql("year_cell")} AS ano, sum({amount_of("amount_cell")}) AS pib
FROM records WHERE {amount_of("amount_cell")} >= 0 GROUP BY ALL"""

SECTOR_FACTS = f"""
SELECT m.municipio_id, c.ano, sector, sum(amount) AS amount, count(*) AS source_rows,
       m.nome, m.uf, s.regiao, p.price_level
FROM ({SECTOR_AMOUNTS}) c
LEFT JOIN municipalities m ON m.municipio_id = c.municipio_id
LEFT JOIN federal_states s ON s.uf = m.uf
LEFT JOIN price_levels p ON p.ano = c.ano
GROUP BY ALL"""

PANEL_BY_YEAR = f"""
SELECT municipio, {", ".join(f"max(pib) FILTER (ano = {year}) AS pib_{year}" for year in range(2010, 2022))},
       count(*) FILTER (ano IS NULL OR ano NOT BETWEEN 2010 AND 2021) AS other_rows
FROM silver_panel GROUP BY municipio"""

SIZE_CLASS_TOTALS = f"""
SELECT ano, size_class, least_pib::BIGINT AS least_pib, count(*) AS municipality_count, sum(pib) AS pib
FROM ({OBSERVATIONS})
JOIN (VALUES ('very small', 0, 1e3), ('small', 1e3, 1e4), ('medium', 1e4, 1e5), ('large', 1e5, 1e6),
             ('very large', 1e6, 'Infinity'::DOUBLE)) classes(size_class, least_pib, beyond)
ON pib >= least_pib AND pib < beyond
GROUP BY ALL"""
