"""DuckDB SQL equivalents of the revision jobs; see `panelmill.sql`."""

from panelmill.sql import REVISED_PANEL, STORED_SILVER, VALID_REVISIONS, growth_sql

_JOIN_CONDITION = (
    "n.municipio IS NOT DISTINCT FROM o.municipio AND n.ano IS NOT DISTINCT FROM o.ano"
)

MERGED_SILVER = REVISED_PANEL

GROWTH_CHANGES = f"""
WITH o AS ({growth_sql(STORED_SILVER)}), n AS ({growth_sql(REVISED_PANEL)})
SELECT coalesce(o.municipio, n.municipio) AS municipio, coalesce(o.ano, n.ano) AS ano,
       CASE WHEN o.pib_municipio IS NULL THEN 'insert' WHEN n.pib_municipio IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       n.pib_municipio, n.pib_ano_anterior, n.crescimento_percentual
FROM o FULL JOIN n ON {_JOIN_CONDITION}
WHERE n.pib_municipio IS DISTINCT FROM o.pib_municipio OR n.pib_ano_anterior IS DISTINCT FROM o.pib_ano_anterior"""

SYNCED_ROWS_BY_YEAR = f"""
SELECT coalesce(o.ano, n.ano) AS ano, count(*) FILTER (o.pib IS NULL) AS inserted_rows,
       count(*) FILTER (o.pib <> n.pib) AS updated_rows, count(*) FILTER (n.pib IS NULL) AS deleted_rows,
       count(n.pib) AS row_count, coalesce(sum(n.pib), 0) AS pib_sum
FROM silver_panel o FULL JOIN ({REVISED_PANEL}) n ON {_JOIN_CONDITION} GROUP BY ALL"""

VERSION_HISTORY = f"""
WITH events AS (
    SELECT municipio, ano, published_at, change_kind, pib, revision_id FROM ({VALID_REVISIONS})
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY municipio, ano, published_at)
    UNION ALL SELECT municipio, ano, NULL, 'upsert', pib, NULL FROM silver_panel)
SELECT municipio, ano, published_at AS valid_from,
       lead(published_at) OVER (PARTITION BY municipio, ano ORDER BY published_at NULLS FIRST) AS valid_to,
       pib, revision_id
FROM events QUALIFY change_kind = 'upsert'"""

TOTALS_BY_VINTAGE = f"""
WITH valid AS (SELECT *, date_trunc('month', received_at)::DATE AS received_in FROM ({VALID_REVISIONS})),
known AS (
    SELECT vintage, ano, pib, change_kind
    FROM (FROM valid UNION ALL BY NAME SELECT *, 'upsert' AS change_kind FROM silver_panel)
    JOIN (SELECT DISTINCT received_in AS vintage FROM valid) ON coalesce(received_in, vintage) <= vintage
    QUALIFY row_number() OVER (
        PARTITION BY vintage, municipio, ano ORDER BY published_at DESC NULLS LAST, revision_id DESC) = 1)
SELECT vintage, ano, count(*) AS row_count, sum(pib) AS pib_total_brasil
FROM known WHERE change_kind = 'upsert' GROUP BY ALL"""

REVISION_SIZES = f"""
SELECT ano, count(*) AS revised_figures, count(*) FILTER (n.pib > o.pib) AS raised_figures,
       count(*) FILTER (n.pib < o.pib) AS lowered_figures, avg(n.pib / o.pib - 1) * 100 AS mean_percent,
       avg(abs(n.pib / o.pib - 1)) * 100 AS mean_absolute_percent, (sum(n.pib) / sum(o.pib) - 1) * 100 AS net_percent
FROM silver_panel o JOIN ({REVISED_PANEL}) n USING (municipio, ano)
WHERE revision_id IS NOT NULL AND o.pib > 0 AND isfinite(o.pib) GROUP BY ano"""

PANEL_AT_MIDYEAR = f"""
SELECT municipio, ano, pib, revision_id FROM (
    FROM (FROM silver_panel UNION ALL BY NAME FROM ({VALID_REVISIONS}) WHERE received_at <= TIMESTAMP '2024-07-01')
    QUALIFY row_number() OVER (PARTITION BY municipio, ano ORDER BY published_at DESC NULLS LAST, revision_id DESC) = 1)
WHERE change_kind IS DISTINCT FROM 'delete'"""
