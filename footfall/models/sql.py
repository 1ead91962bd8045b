"""DuckDB reference SQL for testing the only model with a closed-form solution."""

from __future__ import annotations

from footfall.operators.sql import CLEAN_TRAFFIC

# Use exact sums: with large outliers, the result of `regr_intercept` depends on row order.
DONATION_RESPONSE_SQL = f"""
WITH points AS (
    SELECT site_id, session_count::HUGEINT AS x, donation_count::HUGEINT AS y FROM {CLEAN_TRAFFIC}
), moments AS (
    SELECT site_id, count(*) AS observations,
        nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0)::DOUBLE AS xx,
        nullif(count(*) * sum(y * y) - sum(y) * sum(y), 0)::DOUBLE AS yy,
        (count(*) * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy,
        (sum(y) * sum(x * x) - sum(x) * sum(x * y))::DOUBLE AS at_zero
    FROM points GROUP BY site_id
), fitted AS (
    SELECT site_id, observations, xy / xx AS slope, at_zero / xx AS intercept,
        xy * xy / (xx * yy) AS r_squared
    FROM moments
)
SELECT site_id, observations, if(abs(slope) <= 1e-9, 0, slope) AS slope,
    if(abs(intercept) <= 1e-9, 0, intercept) AS intercept,
    if(r_squared <= 1e-9, 0, r_squared) AS r_squared
FROM fitted
"""
