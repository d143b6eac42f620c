"""DuckDB reference queries for the territorial analyses; see `panelmill.sql`."""

from panelmill.sql import VALID_AMOUNTS


def _edges_sql(edge_table: str, endpoint_cols: tuple[str, str], node_table: str) -> str:
    """Build SQL for the distinct edges between the given nodes, in both directions and without self-loops."""
    src_col, dst_col = endpoint_cols
    return f"""
    FROM (SELECT {src_col} AS a, {dst_col} AS b FROM {edge_table} UNION SELECT {dst_col}, {src_col} FROM {edge_table})
    WHERE a <> b AND a IN (SELECT municipio_id FROM {node_table}) AND b IN (SELECT municipio_id FROM {node_table})"""


def _connected_components_sql(
    edge_table: str, endpoint_cols: tuple[str, str], node_table: str
) -> str:
    """Build SQL that labels each node with the smallest id in its connected component."""
    return f"""
    WITH RECURSIVE links AS ({_edges_sql(edge_table, endpoint_cols, node_table)}),
    reach(municipio_id, origin) AS (
        SELECT municipio_id, municipio_id FROM {node_table}
        UNION SELECT b, origin FROM reach JOIN links ON a = municipio_id AND origin < b)
    SELECT municipio_id, min(origin) AS component FROM reach GROUP BY ALL"""


_BORDER_COLUMNS = ("municipio_id", "neighbour_id")

MORANS_I = f"""
WITH output AS (
    SELECT municipio_id, ano, sum(agropecuaria) AS pib FROM ({VALID_AMOUNTS}) JOIN municipalities USING (municipio_id)
    GROUP BY ALL HAVING pib > 0),
centred AS (SELECT *, ln(pib) - avg(ln(pib)) OVER (PARTITION BY ano) AS z FROM output),
pairs AS (
    SELECT x.ano, count(*) AS n, sum(x.z * y.z) AS products
    FROM ({_edges_sql("borders", _BORDER_COLUMNS, "municipalities")})
    JOIN centred x ON x.municipio_id = a JOIN centred y ON y.municipio_id = b AND y.ano = x.ano
    WHERE a < b GROUP BY ALL)
SELECT ano, count(*) AS municipality_count, coalesce(n, 0) AS pair_count,
       CASE WHEN min(pib) < max(pib) THEN count(*) / n * products / sum(z * z) END AS morans_i
FROM centred LEFT JOIN pairs USING (ano) GROUP BY ano, n, products"""

FARM_BELTS = f"""
WITH farm_led AS MATERIALIZED (
    SELECT municipio_id, sum(agropecuaria) AS pib FROM ({VALID_AMOUNTS}) JOIN municipalities USING (municipio_id)
    WHERE ano = 2021 GROUP BY ALL HAVING pib > greatest(sum(industria), sum(servicos), sum(administracao), 0))
SELECT municipio_id, component AS belt_id, count(*) OVER belt AS belt_size, sum(pib) OVER belt AS belt_pib
FROM ({_connected_components_sql("borders", _BORDER_COLUMNS, "farm_led")}) JOIN farm_led USING (municipio_id)
WINDOW belt AS (PARTITION BY component)"""

NEAREST_HUBS = f"""
WITH RECURSIVE links AS MATERIALIZED ({_edges_sql("borders", _BORDER_COLUMNS, "municipalities")}),
wave(municipio_id, hub_id, hops) USING KEY (municipio_id) AS (
    SELECT municipio_id, municipio_id, 0 FROM ({VALID_AMOUNTS}) WHERE ano = 2021 GROUP BY ALL HAVING sum(gdp) >= 2000000
    UNION ALL
    SELECT b, min(hub_id), min(hops) + 1 FROM wave JOIN links ON a = municipio_id
    WHERE NOT EXISTS (FROM recurring.wave settled WHERE settled.municipio_id = b) GROUP BY b)
SELECT municipio_id, hub_id, hops FROM municipalities LEFT JOIN wave USING (municipio_id)"""

COMPARABLE_AREA_GROWTH = f"""
WITH areas AS (
    SELECT municipio_id, component AS area_id, count(*) OVER (PARTITION BY component) AS members
    FROM ({_connected_components_sql("territory_splits", ("child_id", "parent_id"), "municipalities")})),
output AS (
    SELECT area_id, ano, members, sum(agropecuaria) AS pib FROM ({VALID_AMOUNTS}) JOIN areas USING (municipio_id)
    WHERE agropecuaria IS NOT NULL GROUP BY ALL)
SELECT *, lag(pib) OVER (PARTITION BY area_id ORDER BY ano) AS pib_ano_anterior,
       (pib - pib_ano_anterior) / nullif(pib_ano_anterior, 0) * 100 AS crescimento_percentual
FROM output"""

HOT_SPOTS = f"""
WITH logs AS (
    SELECT municipio_id, ln(sum(agropecuaria)) AS x FROM ({VALID_AMOUNTS}) JOIN municipalities USING (municipio_id)
    WHERE ano = 2021 AND agropecuaria > 0 GROUP BY municipio_id),
scores AS MATERIALIZED (SELECT municipio_id, (x - avg(x) OVER ()) / nullif(stddev_pop(x) OVER (), 0) AS z FROM logs),
links AS ({_edges_sql("borders", ("municipio_id", "neighbour_id"), "scores")})
SELECT a AS municipio_id, own.z AS score, count(*) AS neighbours, avg(other.z) AS neighbour_score,
       CASE WHEN score > 0 THEN if(neighbour_score > 0, 'hot spot', 'high outlier')
            WHEN score <= 0 THEN if(neighbour_score > 0, 'low outlier', 'cold spot') END AS pattern
FROM links JOIN scores own ON own.municipio_id = a JOIN scores other ON other.municipio_id = b GROUP BY a, own.z"""
