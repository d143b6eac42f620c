"""DuckDB reference queries for the streaming tables after the final batch; see `panelmill.sql`."""

from panelmill.sql import (
    FARM_PANEL,
    OBSERVATIONS,
    REVISED_PANEL,
    TYPED_ROWS,
    VALID_REVISIONS,
    growth_sql,
    ranking_sql,
)

LIVE_SILVER = f"""
SELECT municipio, t.ano, sum(pib) AS pib, count(*) AS source_rows, max(loaded_at) AS last_loaded_at
FROM ({TYPED_ROWS}) t JOIN bronze_accounts USING (row_id) WHERE pib >= 0 GROUP BY ALL"""

LIVE_GROWTH = growth_sql(FARM_PANEL)

LIVE_TOTALS = f"""
SELECT ano, count(*) AS row_count, count(revision_id) AS revised_rows, sum(pib) AS pib_total_brasil
FROM ({REVISED_PANEL}) GROUP BY ano"""

LIVE_TOP_TEN = f"FROM ({ranking_sql(REVISED_PANEL)}) WHERE rank <= 10"

REVISION_ACTIVITY = """
SELECT published_at::DATE AS published_on, change_kind, count(*) AS revisions,
       count(*) FILTER (received_at > published_at + INTERVAL 24 HOUR) AS late_revisions,
       floor(max(epoch_us(received_at) - epoch_us(published_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT * FROM panel_revisions) GROUP BY ALL"""

REVISION_ALERTS = f"""
SELECT revision_id, municipio, ano, s.pib AS stored_pib, r.pib AS revised_pib,
       (r.pib - s.pib) / nullif(s.pib, 0) * 100 AS change_percent
FROM ({VALID_REVISIONS}) r JOIN ({OBSERVATIONS}) s USING (municipio, ano)
WHERE change_kind = 'upsert' AND abs(r.pib - s.pib) > 0.25 * s.pib"""
