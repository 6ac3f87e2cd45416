"""DuckDB reference query for the final failure bursts."""

from filewharf.plans.transfers_sql import WITH_ATTEMPTS

FAILURE_BURSTS = f"""{WITH_ATTEMPTS}, failures AS (
    SELECT *, epoch_us(started_at) - lag(epoch_us(started_at)) OVER (PARTITION BY repo_slug ORDER BY started_at) AS gap
    FROM attempts WHERE NOT is_good
), numbered AS (
    SELECT *, count(*) FILTER (gap > 5 * 60 * 1000000) OVER (PARTITION BY repo_slug ORDER BY started_at) AS burst_no
    FROM failures
)
SELECT repo_slug, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS n_failures,
    count(DISTINCT url) AS n_urls
FROM numbered GROUP BY repo_slug, burst_no HAVING n_failures >= 3
"""
