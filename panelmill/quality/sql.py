"""DuckDB reference queries for the quality checks; see `panelmill.sql`."""

from panelmill.sql import (
    FARM_PANEL,
    SECTOR_NAMES,
    TYPED_ROWS,
    VALID_AMOUNTS,
    amount_of,
    growth_sql,
    clean_name_sql,
    valid_amount_sql,
    parse_year_sql,
)

_GDP_COMPONENT_COLUMNS = [*[f"vab_{sector}" for sector in SECTOR_NAMES], "impostos"]
TEXT_COLUMNS = [
    "ano",
    "uf",
    "nome_do_municipio",
    *_GDP_COMPONENT_COLUMNS,
    "pib_total",
    "nota",
]

ACCOUNTS_PREVIEW = "FROM bronze_accounts ORDER BY row_id LIMIT 5"

TEXT_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count, min({name}) AS min_text, max({name}) AS max_text,
           max(length({name}))::INTEGER AS max_length
    FROM bronze_accounts""" for name in TEXT_COLUMNS)

ROW_VALIDATION_RESULTS = f"""
SELECT t.*, CASE WHEN coalesce(vab_agropecuaria, '') = '' THEN 'missing' WHEN pib IS NULL THEN 'unreadable'
                 WHEN pib < 0 THEN 'negative' ELSE 'kept' END AS verdict
FROM ({TYPED_ROWS}) t JOIN bronze_accounts USING (row_id)"""

DAILY_LOADS = f"""
SELECT loaded_at::DATE AS loaded_on, count(*) AS row_count, count(*) FILTER (verdict = 'kept') AS kept_rows,
       count(*) FILTER (verdict = 'missing') AS missing_rows,
       count(*) FILTER (verdict = 'unreadable') AS unreadable_rows,
       count(*) FILTER (verdict = 'negative') AS negative_rows, count(*) - count(v.ano) AS undated_rows,
       count(*) - count(nullif(municipio, '')) AS unnamed_rows, coalesce(sum(pib) FILTER (pib >= 0), 0) AS kept_amount
FROM ({ROW_VALIDATION_RESULTS}) v JOIN bronze_accounts USING (row_id) GROUP BY loaded_on"""

DUPLICATE_ROWS_BY_YEAR = f"""
WITH marked AS (
    SELECT row_id, row_id > min(row_id) OVER (PARTITION BY municipio_id, {", ".join(TEXT_COLUMNS)}) AS resent
    FROM bronze_accounts)
SELECT ano, count(*) AS row_count, count(*) FILTER (resent) AS resent_rows,
       coalesce(sum(pib) FILTER (pib >= 0), 0) AS pib_as_loaded,
       coalesce(sum(pib) FILTER (pib >= 0 AND NOT resent), 0) AS pib_without_resent
FROM ({TYPED_ROWS}) JOIN marked USING (row_id) GROUP BY ano"""

_HAS_DECIMAL_COMMA = (
    r"regexp_full_match(vab_agropecuaria, '\s*[+-]?(\d+|\d{1,3}(\.\d{3})+),\d+\s*')"
)
_DOT_DECIMAL_CELL = f"if({_HAS_DECIMAL_COMMA}, replace(replace(vab_agropecuaria, '.', ''), ',', '.'), vab_agropecuaria)"

PANEL_WITH_DECIMAL_COMMAS = f"""
WITH typed AS (
    SELECT {clean_name_sql("nome_do_municipio")} AS municipio, {parse_year_sql("ano")} AS ano,
           {_HAS_DECIMAL_COMMA} AS recovered, {_DOT_DECIMAL_CELL} AS cell
    FROM bronze_accounts)
SELECT municipio, ano, sum({amount_of("cell")}) AS pib, count(*) FILTER (recovered) AS recovered_rows
FROM typed WHERE {amount_of("cell")} >= 0 GROUP BY ALL"""

UNBALANCED_ROWS = f"""
SELECT row_id, {amount_of("pib_total")} AS reported, round({" + ".join(map(amount_of, _GDP_COMPONENT_COLUMNS))}, 3) AS computed,
       round(reported - computed, 3) AS gap
FROM bronze_accounts WHERE isfinite(reported) AND isfinite(computed) AND abs(gap) > 0.005"""

HOMONYMS = f"""
WITH parts AS (
    SELECT {clean_name_sql("nome_do_municipio")} AS municipio, municipio_id, m.uf, sum({valid_amount_sql("vab_agropecuaria")}) AS pib
    FROM bronze_accounts JOIN municipalities m USING (municipio_id) GROUP BY ALL)
SELECT municipio, municipio_id, uf, count(*) OVER name AS namesakes, pib, pib / nullif(sum(pib) OVER name, 0) AS share
FROM parts WHERE municipio IS NOT NULL AND pib IS NOT NULL
WINDOW name AS (PARTITION BY municipio) QUALIFY namesakes > 1"""


def _normalize_name_sql(name: str) -> str:
    return rf"trim(regexp_replace(upper(strip_accents({name})), '[\s\pZ]+', ' ', 'g'))"


# DuckDB computes edit distance on bytes, so this assumes names normalize to ASCII, as most Latin-script names do.
RESOLVED_NAMES = f"""
WITH spellings AS (
    SELECT DISTINCT uf, nome_do_municipio, {_normalize_name_sql("nome_do_municipio")} AS folded
    FROM bronze_accounts WHERE uf IS NOT NULL AND nome_do_municipio IS NOT NULL),
official AS (SELECT municipio_id, uf, {_normalize_name_sql("nome")} AS folded FROM municipalities),
best AS (
    SELECT s.uf, nome_do_municipio, municipio_id, levenshtein(s.folded, o.folded)::INTEGER AS edits
    FROM spellings s JOIN official o ON o.uf = upper(trim(s.uf, ' '))
    WHERE abs(length(s.folded) - length(o.folded)) <= 1 AND edits <= 1
    QUALIFY edits = min(edits) OVER (PARTITION BY s.uf, nome_do_municipio))
SELECT uf, nome_do_municipio, min(municipio_id) AS matched_id, min(edits) AS edits, count(edits) AS best_matches
FROM spellings LEFT JOIN best USING (uf, nome_do_municipio) GROUP BY ALL"""

LAYERS_BY_YEAR = f"""
WITH bronze AS (
    SELECT ano, count(*) AS bronze_rows, count(*) - count(*) FILTER (pib >= 0) AS dropped_rows,
           coalesce(sum(pib) FILTER (pib >= 0), 0) AS kept_amount
    FROM ({TYPED_ROWS}) GROUP BY ano),
silver AS (SELECT ano, count(*) AS n, sum(pib) AS amount FROM ({FARM_PANEL}) GROUP BY ano),
growth AS (SELECT ano, count(*) AS n FROM ({growth_sql(FARM_PANEL)}) GROUP BY ano)
SELECT b.*, coalesce(s.n, 0) AS silver_rows, coalesce(s.amount, 0) AS silver_amount, silver_amount AS gold_amount,
       least(silver_rows, 10) AS top_rows, coalesce(g.n, 0) AS growth_rows
FROM bronze b
LEFT JOIN silver s ON s.ano IS NOT DISTINCT FROM b.ano
LEFT JOIN growth g ON g.ano IS NOT DISTINCT FROM b.ano"""

SILVER_DIFFERENCES = f"""
SELECT coalesce(o.municipio, n.municipio) AS municipio, coalesce(o.ano, n.ano) AS ano,
       CASE WHEN o.pib IS NULL THEN 'added' WHEN n.pib IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.pib AS old_pib, n.pib AS new_pib
FROM silver_panel o
FULL JOIN ({FARM_PANEL}) n ON n.municipio IS NOT DISTINCT FROM o.municipio AND n.ano IS NOT DISTINCT FROM o.ano
WHERE CASE WHEN isfinite(o.pib) AND isfinite(n.pib) THEN abs(n.pib - o.pib) > 0.01 * o.pib
           ELSE n.pib IS DISTINCT FROM o.pib END"""

REPAIRED_PANEL = f"""
WITH typed AS (
    SELECT municipio_id, uf, nome_do_municipio, {parse_year_sql("ano")} AS ano, {_DOT_DECIMAL_CELL} AS cell
    FROM (SELECT DISTINCT * EXCLUDE (row_id, loaded_at) FROM bronze_accounts))
SELECT coalesce(m.municipio_id, matched_id) AS municipio_id, ano, sum({valid_amount_sql("cell")}) AS pib,
       count(*) AS source_rows, count(matched_id) FILTER (m.municipio_id IS NULL) AS matched_rows
FROM typed t
LEFT JOIN (FROM ({RESOLVED_NAMES}) WHERE best_matches = 1) USING (uf, nome_do_municipio)
LEFT JOIN municipalities m ON m.municipio_id = t.municipio_id
WHERE ano IS NOT NULL AND {valid_amount_sql("cell")} IS NOT NULL GROUP BY ALL"""

MISSING_REPORTS = f"""
WITH first_years AS (
    SELECT municipio_id AS child_id, min(ano) AS first_year FROM ({VALID_AMOUNTS}) WHERE agropecuaria >= 0 GROUP BY ALL),
founded AS (
    SELECT child_id AS municipio_id, min(coalesce(split_year, first_year, 2021)) AS founded
    FROM territory_splits LEFT JOIN first_years USING (child_id) GROUP BY ALL)
SELECT municipio_id, ano::INTEGER AS ano, uf, nome, count(c.ano) AS unusable_rows
FROM (SELECT *, unnest(range(2010, 2022)) AS ano FROM municipalities LEFT JOIN founded USING (municipio_id))
LEFT JOIN ({VALID_AMOUNTS}) c USING (municipio_id, ano)
WHERE ano >= coalesce(founded, ano) GROUP BY ALL HAVING count(agropecuaria) = 0"""

FOREIGN_KEY_CHECKS = """
WITH ids(table_name, column_name, id) AS (
    SELECT 'bronze_accounts', 'municipio_id', municipio_id FROM bronze_accounts
    UNION ALL SELECT 'population_counts', 'municipio_id', municipio_id FROM population_counts
    UNION ALL SELECT 'borders', 'municipio_id', municipio_id FROM borders
    UNION ALL SELECT 'borders', 'neighbour_id', neighbour_id FROM borders
    UNION ALL SELECT 'territory_splits', 'child_id', child_id FROM territory_splits
    UNION ALL SELECT 'territory_splits', 'parent_id', parent_id FROM territory_splits)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (NOT known) AS unknown_rows, count(DISTINCT id) FILTER (NOT known) AS unknown_ids,
       count(DISTINCT id) FILTER (known) AS registered_ids
FROM (SELECT *, id IN (SELECT municipio_id FROM municipalities) AS known FROM ids) GROUP BY ALL"""

DERIVED_AMOUNTS = f"""
WITH cells AS (
    SELECT row_id, column_name, cell, if(isfinite({amount_of("cell")}), {amount_of("cell")}, NULL) AS amount,
           if(column_name = 'pib_total', -1, 1) AS side
    FROM bronze_accounts UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(_GDP_COMPONENT_COLUMNS)}, pib_total)))
SELECT row_id, column_name, cell, round(-side * sum(side * amount) OVER (PARTITION BY row_id), 3) AS deduced
FROM cells QUALIFY amount IS NULL AND count(amount) OVER (PARTITION BY row_id) = 5"""

PANEL_WITH_MERGED_SPELLINGS = f"""
SELECT usual AS municipio, ano, sum(pib) AS pib, count(*) AS spellings
FROM (SELECT *, first(municipio) OVER (PARTITION BY {_normalize_name_sql("municipio")} ORDER BY years DESC, municipio) AS usual
      FROM (SELECT *, count(*) OVER (PARTITION BY municipio) AS years FROM silver_panel))
GROUP BY usual, ano"""

IMPUTED_REPORTS = f"""
WITH output AS MATERIALIZED (
    SELECT municipio_id, uf, ano, sum(agropecuaria) AS pib
    FROM ({VALID_AMOUNTS}) JOIN municipalities USING (municipio_id) WHERE agropecuaria IS NOT NULL GROUP BY ALL),
paces AS (
    SELECT b.uf, b.ano, sum(b.pib) / nullif(sum(a.pib), 0) AS state_factor
    FROM output a JOIN output b ON b.municipio_id = a.municipio_id AND b.ano = a.ano::BIGINT + 1 GROUP BY ALL),
due AS (
    SELECT municipio_id, uf, ano
    FROM (SELECT municipio_id, uf, max(ano) AS last_year FROM output GROUP BY ALL) s, (SELECT DISTINCT ano FROM output)
    WHERE ano <= greatest(last_year, (SELECT max(p.ano) FROM paces p WHERE p.uf = s.uf))),
skipped AS (
    SELECT d.*, o.ano AS reported, o.pib
    FROM due d ASOF JOIN output o ON o.municipio_id = d.municipio_id AND o.ano <= d.ano WHERE o.ano < d.ano)
SELECT municipio_id, ano, uf,
       pib * coalesce(product(state_factor) OVER (PARTITION BY municipio_id, reported ORDER BY ano
                                                  ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW), 1) AS previous_pib,
       state_factor, previous_pib * coalesce(state_factor, 1) AS estimated_pib
FROM skipped LEFT JOIN paces USING (uf, ano)"""
