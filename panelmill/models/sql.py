"""DuckDB SQL equivalents of the closed-form models; see `panelmill.sql`."""

from panelmill.sql import OBSERVATIONS

FITTED_TRENDS = f"""
SELECT municipio, count(*)::INTEGER AS observations, max(ano) AS last_year,
       exp(regr_slope(ln(pib), ano)) AS growth_factor,
       exp(regr_intercept(ln(pib), ano) + regr_slope(ln(pib), ano) * (max(ano)::BIGINT + 1)) AS projected_pib
FROM ({OBSERVATIONS}) WHERE pib > 0 GROUP BY municipio HAVING count(*) >= 3"""

CONVERGENCE_FITS = f"""
WITH positive AS MATERIALIZED (FROM ({OBSERVATIONS}) WHERE pib > 0),
pairs AS (
    SELECT a.ano AS base_year, ln(a.pib) AS x, ln(b.pib / a.pib) / 5 AS y
    FROM positive a JOIN positive b ON b.municipio = a.municipio AND b.ano = a.ano::BIGINT + 5)
SELECT base_year, count(*) AS observations, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM pairs GROUP BY base_year HAVING count(*) >= 3 AND min(x) < max(x)"""
