"""DuckDB SQL equivalents of the reports; see `panelmill.sql`."""

from panelmill.sql import (
    OBSERVATIONS,
    SECTOR_AMOUNTS,
    SECTOR_NAMES,
    STORED_SILVER,
    VALID_AMOUNTS,
    ranking_sql,
)

FILLED_PANEL = f"""
WITH observed AS ({OBSERVATIONS}),
grid AS (
    SELECT municipio, ano FROM (SELECT municipio, min(ano) AS low, max(ano) AS high FROM observed GROUP BY ALL)
    JOIN (SELECT DISTINCT ano FROM observed) ON ano BETWEEN low AND high)
SELECT g.municipio, g.ano,
       if(a.ano = b.ano, a.pib, a.pib + (b.pib - a.pib) * (g.ano::BIGINT - a.ano) / (b.ano::BIGINT - a.ano)) AS pib,
       a.ano < b.ano AS interpolated, TRY_CAST(greatest(b.ano::BIGINT - a.ano - 1, 0) AS INTEGER) AS gap_years
FROM grid g
ASOF JOIN observed a ON a.municipio = g.municipio AND a.ano <= g.ano
ASOF JOIN observed b ON b.municipio = g.municipio AND b.ano >= g.ano"""

COMPOUND_GROWTH = f"""
SELECT municipio, count(*)::INTEGER AS observations, min(ano) AS first_year, max(ano) AS last_year,
       arg_min(pib, ano) AS first_pib, arg_max(pib, ano) AS last_pib,
       (pow(last_pib / nullif(first_pib, 0), 1 / (last_year::BIGINT - first_year)) - 1) * 100 AS annual_growth_percent
FROM ({OBSERVATIONS}) GROUP BY municipio HAVING count(*) > 1"""

REAL_GROWTH = f"""
SELECT municipio, o.ano, pib * 100 / price_level AS real_pib, lag(o.ano) OVER series AS previous_year,
       (pow(real_pib / nullif(lag(real_pib) OVER series, 0), 1 / (o.ano - previous_year)) - 1) * 100
           AS real_growth_percent
FROM ({OBSERVATIONS}) o JOIN price_levels p ON p.ano = o.ano AND isfinite(price_level) AND price_level > 0
WINDOW series AS (PARTITION BY municipio ORDER BY o.ano)"""

MOVING_AVERAGE = f"""
WITH observed AS ({OBSERVATIONS})
SELECT o.municipio, o.ano, o.pib, count(*) FILTER (e.ano >= o.ano::BIGINT - 2)::INTEGER AS years_averaged,
       avg(e.pib) FILTER (e.ano >= o.ano::BIGINT - 2) AS average_pib, max(e.pib) AS peak_pib,
       o.pib / nullif(peak_pib, 0) AS share_of_peak
FROM observed o JOIN observed e ON e.municipio = o.municipio AND e.ano <= o.ano GROUP BY o.municipio, o.ano, o.pib"""

_WITH_PREVIOUS_YEAR = f"""
SELECT o.*, b.pib AS base
FROM ({OBSERVATIONS}) o JOIN ({OBSERVATIONS}) b ON b.municipio = o.municipio AND b.ano = o.ano::BIGINT - 1"""

DECLINE_SPELLS = f"""
WITH declines AS (
    SELECT *, ano - row_number() OVER (PARTITION BY municipio ORDER BY ano) AS run
    FROM ({_WITH_PREVIOUS_YEAR}) WHERE pib < base),
spells AS (
    SELECT municipio, min(ano) AS first_year, max(ano) AS last_year, max(base) AS peak_pib, min(pib) AS trough_pib
    FROM declines GROUP BY municipio, run HAVING count(*) >= 2)
SELECT s.*, (peak_pib - trough_pib) / peak_pib * 100 AS loss_percent, min(o.ano) AS recovery_year
FROM spells s LEFT JOIN ({OBSERVATIONS}) o ON o.municipio = s.municipio AND o.ano > last_year AND o.pib >= peak_pib
GROUP BY ALL"""

ISOLATED_SPIKES = f"""
SELECT o.municipio, o.ano, o.pib, base AS pib_before, a.pib AS pib_after, sqrt(base * a.pib) AS expected_pib
FROM ({_WITH_PREVIOUS_YEAR}) o JOIN ({OBSERVATIONS}) a ON a.municipio = o.municipio AND a.ano = o.ano::BIGINT + 1
WHERE least(base, o.pib, a.pib) > 0
  AND ((o.pib > 4 * base AND o.pib > 4 * a.pib) OR (base > 4 * o.pib AND a.pib > 4 * o.pib))"""

COMPLETE_RANKING = ranking_sql(STORED_SILVER)

CUMULATIVE_SHARES = f"""
SELECT municipio, ano, pib, row_number() OVER ranking::INTEGER AS rank,
       pib / nullif(sum(pib) OVER whole, 0) AS share,
       sum(pib) OVER ranking / nullif(sum(pib) OVER whole, 0) AS cumulative_share
FROM ({OBSERVATIONS})
WINDOW whole AS (PARTITION BY ano), ranking AS (PARTITION BY ano ORDER BY pib DESC, municipio)"""

RANK_MOVERS = f"""
WITH ranked AS ({ranking_sql(OBSERVATIONS)}),
moves AS (
    SELECT o.ano, o.municipio, o.rank, b.rank AS previous_rank, b.rank - o.rank AS places_gained
    FROM ranked o JOIN ranked b ON b.municipio = o.municipio AND b.ano = o.ano::BIGINT - 1 AND b.rank <> o.rank)
SELECT ano, if(places_gained > 0, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY ano, direction ORDER BY abs(places_gained) DESC, municipio)::INTEGER AS mover_no,
       municipio, rank, previous_rank, places_gained
FROM moves QUALIFY mover_no <= 10"""

TOP_TEN_TENURE = f"""
WITH leaders AS (
    SELECT *, ano - row_number() OVER (PARTITION BY municipio ORDER BY ano) AS run
    FROM ({ranking_sql(OBSERVATIONS)}) WHERE rank <= 10)
SELECT municipio, count(*)::INTEGER AS years_in_top, min(ano) AS first_year, max(ano) AS last_year,
       min(rank) AS best_rank, max(streak)::INTEGER AS longest_streak, count(DISTINCT run)::INTEGER AS entries
FROM (SELECT *, count(*) OVER (PARTITION BY municipio, run) AS streak FROM leaders) GROUP BY municipio"""

GROWTH_CONTRIBUTORS = f"""
WITH observed AS ({OBSERVATIONS}),
sides AS (
    SELECT municipio, ano, sum(now) AS now, sum(before) AS before
    FROM (SELECT municipio, ano, pib AS now FROM observed
          UNION ALL BY NAME SELECT municipio, ano::BIGINT + 1 AS ano, pib AS before FROM observed)
    GROUP BY ALL),
changes AS (
    SELECT ano, municipio, coalesce(now, 0) - coalesce(before, 0) AS pib_change,
           sum(now) OVER (PARTITION BY ano) AS total, sum(before) OVER (PARTITION BY ano) AS base
    FROM sides)
SELECT ano::INTEGER AS ano,
       row_number() OVER (PARTITION BY ano ORDER BY abs(pib_change) DESC, municipio)::INTEGER AS rank,
       municipio, pib_change, pib_change / nullif(base, 0) * 100 AS contribution_points,
       (total - base) / nullif(base, 0) * 100 AS national_growth_percent
FROM changes WHERE total IS NOT NULL AND base IS NOT NULL QUALIFY rank <= 10"""

CONCENTRATION = f"""
SELECT ano, count(*) AS municipality_count, median(pib) AS median_pib,
       2 * sum(i * pib) / nullif(count(*) * sum(pib), 0) - (count(*) + 1) / count(*) AS gini,
       sum(pow(pib / nullif(total, 0), 2)) AS herfindahl,
       sum(pib) FILTER (i > n - 10) / nullif(sum(pib), 0) AS top_ten_share
FROM (SELECT *, row_number() OVER (PARTITION BY ano ORDER BY pib) AS i, count(*) OVER (PARTITION BY ano) AS n,
             sum(pib) OVER (PARTITION BY ano) AS total
      FROM ({OBSERVATIONS}))
GROUP BY ano"""

QUINTILE_TRANSITIONS = f"""
WITH placed AS (
    SELECT municipio, ano,
           (1 + 5 * (row_number() OVER (PARTITION BY ano ORDER BY pib, municipio) - 1)
                // count(*) OVER (PARTITION BY ano))::INTEGER AS quintile
    FROM ({OBSERVATIONS}))
SELECT o.ano, b.quintile AS from_quintile, o.quintile AS to_quintile, count(*) AS municipality_count,
       count(*) / sum(count(*)) OVER (PARTITION BY o.ano, b.quintile) AS share
FROM placed o JOIN placed b ON b.municipio = o.municipio AND b.ano = o.ano::BIGINT - 1
GROUP BY o.ano, b.quintile, o.quintile"""

GROWTH_OUTLIERS = f"""
WITH rates AS (
    SELECT municipio, ano, (pib - base) / base * 100 AS crescimento_percentual,
           median(crescimento_percentual) OVER (PARTITION BY ano) AS median_growth
    FROM ({_WITH_PREVIOUS_YEAR}) WHERE base > 0)
SELECT *, 0.6745 * (crescimento_percentual - median_growth)
          / nullif(median(abs(crescimento_percentual - median_growth)) OVER (PARTITION BY ano), 0) AS score
FROM rates QUALIFY abs(score) > 3.5"""

REGIONAL_TOTALS = f"""
WITH placed AS (
    SELECT ano, regiao, m.uf, microregion_id, m.municipio_id, agropecuaria AS pib,
           sum(agropecuaria) OVER (PARTITION BY ano) AS country
    FROM ({VALID_AMOUNTS}) c
    LEFT JOIN municipalities m ON m.municipio_id = c.municipio_id LEFT JOIN federal_states s ON s.uf = m.uf
    WHERE agropecuaria IS NOT NULL)
SELECT CASE grouping(regiao, uf, microregion_id)
           WHEN 0 THEN 'microregion' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'country' END AS area_level,
       ano, regiao, uf, microregion_id, sum(pib) AS pib, count(DISTINCT municipio_id) AS municipality_count,
       sum(pib) / nullif(max(country), 0) AS share_of_country
FROM placed GROUP BY ano, ROLLUP (regiao, uf, microregion_id)"""

TOP_PRODUCERS_BY_STATE = f"""
WITH output AS (
    SELECT uf, ano, municipio_id, nome, sum(agropecuaria) AS pib
    FROM ({VALID_AMOUNTS}) JOIN municipalities USING (municipio_id) WHERE agropecuaria IS NOT NULL GROUP BY ALL)
SELECT uf, ano, row_number() OVER (PARTITION BY uf, ano ORDER BY pib DESC, municipio_id)::INTEGER AS rank,
       municipio_id, nome, pib, pib / nullif(sum(pib) OVER (PARTITION BY uf, ano), 0) AS share_of_state
FROM output QUALIFY rank <= 10"""

GDP_PER_CAPITA = f"""
WITH output AS (
    SELECT municipio_id, ano, sum(gdp) AS gdp FROM ({VALID_AMOUNTS})
    WHERE municipio_id IS NOT NULL AND gdp IS NOT NULL GROUP BY ALL)
SELECT o.*, p.ano AS population_year, residents, gdp * 1000 / residents AS gdp_per_capita
FROM output o LEFT JOIN population_counts p ON p.municipio_id = o.municipio_id AND p.ano <= o.ano AND residents > 0
QUALIFY row_number() OVER (
    PARTITION BY o.municipio_id, o.ano ORDER BY p.ano DESC, published_on DESC, residents DESC) = 1"""

THEIL_DECOMPOSITION = f"""
WITH output AS (
    SELECT ano, uf, sum(gdp) AS x FROM ({VALID_AMOUNTS}) JOIN municipalities USING (municipio_id)
    GROUP BY ano, uf, municipio_id HAVING x > 0),
compared AS (
    SELECT ano, x / sum(x) OVER whole AS share, ln(x / avg(x) OVER whole) AS overall,
           ln(avg(x) OVER (PARTITION BY ano, uf) / avg(x) OVER whole) AS of_state
    FROM output WINDOW whole AS (PARTITION BY ano))
SELECT ano, count(*) AS municipality_count, round(sum(share * overall), 10) AS theil_total,
       round(sum(share * of_state), 10) AS theil_between, round(sum(share * (overall - of_state)), 10) AS theil_within
FROM compared GROUP BY ano"""

LEADING_SECTORS = f"""
WITH sums AS (
    SELECT municipio_id, ano, sector, sum(amount) AS amount FROM ({SECTOR_AMOUNTS})
    WHERE municipio_id IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT *, sum(amount) OVER (PARTITION BY municipio_id, ano) AS value_added, amount / value_added AS share,
           sum(amount) OVER (PARTITION BY ano, sector) / sum(amount) OVER (PARTITION BY ano) AS national_share
    FROM sums QUALIFY value_added > 0)
SELECT municipio_id, ano, value_added, sector AS leading_sector, share AS leading_share,
       share / national_share AS location_quotient,
       sum(share * share) OVER (PARTITION BY municipio_id, ano) AS herfindahl
FROM shares
QUALIFY row_number() OVER (
    PARTITION BY municipio_id, ano ORDER BY amount DESC, list_position({list(SECTOR_NAMES)}, sector)) = 1"""

SHIFT_SHARE_EFFECTS = f"""
WITH amounts AS (
    SELECT uf, sector, coalesce(sum(amount) FILTER (ano = 2010), 0) AS base_amount,
           coalesce(sum(amount) FILTER (ano = 2021), 0) AS final_amount
    FROM ({SECTOR_AMOUNTS}) JOIN municipalities USING (municipio_id) WHERE ano IN (2010, 2021) GROUP BY ALL),
rates AS (
    SELECT *, sum(final_amount) OVER own / nullif(sum(base_amount) OVER own, 0) - 1 AS s,
           if(s IS NULL, NULL, sum(final_amount) OVER () / sum(base_amount) OVER () - 1) AS g
    FROM amounts WINDOW own AS (PARTITION BY sector))
SELECT uf, sector, base_amount, final_amount, base_amount * g AS national_effect,
       base_amount * (s - g) AS sector_effect, final_amount - base_amount * (1 + s) AS local_effect
FROM rates"""

LIKE_FOR_LIKE_GROWTH = f"""
WITH later AS MATERIALIZED ({OBSERVATIONS}),
earlier AS (SELECT municipio, ano::BIGINT + 1 AS ano, pib AS base FROM later),
pairs AS (FROM later FULL JOIN earlier USING (municipio, ano))
SELECT TRY_CAST(ano AS INTEGER) AS ano, count(pib - base) AS continuing, count(*) - count(base) AS entered,
       count(*) - count(pib) AS departed,
       sum(pib - base) / nullif(sum(base) FILTER (pib IS NOT NULL), 0) * 100 AS like_for_like_percent,
       sum(pib - base) / nullif(sum(base), 0) * 100 AS continuing_points,
       sum(if(base IS NULL, pib, 0)) / nullif(sum(base), 0) * 100 AS entry_points,
       sum(if(pib IS NULL, -base, 0)) / nullif(sum(base), 0) * 100 AS departure_points
FROM pairs GROUP BY pairs.ano HAVING continuing > 0"""
