"""DuckDB SQL equivalents of the download log statistics, with exact baselines for the approximate jobs."""

from filewharf.plans.ingest_steps_sql import IS_GOOD

WITH_ATTEMPTS = f"""
WITH logged AS (
    SELECT * REPLACE (coalesce(repo_slug, 'unknown') AS repo_slug), {IS_GOOD} AS is_good,
        make_timestamp(epoch_us(started_at))::DATE AS day
    FROM download_responses
), attempts AS (
    SELECT DISTINCT *, CASE WHEN is_good THEN octet_length(content) ELSE 0 END AS good_bytes FROM logged
)"""

RUN_SUMMARIES = f"""{WITH_ATTEMPTS}, transfers AS (
    SELECT *, started_at + to_milliseconds(greatest(elapsed_ms, 0)) AS ended_at FROM attempts
), levels AS (
    SELECT *, (
        SELECT count(*) FROM transfers AS other
        WHERE other.batch_id = own.batch_id AND other.started_at <= own.started_at AND other.ended_at > own.started_at
    ) AS under_way
    FROM transfers AS own
)
SELECT batch_id, count(*) AS n_attempts, count(*) FILTER (NOT is_good) AS n_failed,
    sum(good_bytes)::BIGINT AS bytes_ok, min(started_at) AS started_at, max(ended_at) AS ended_at,
    max(under_way)::INT AS peak_parallel, max(under_way) > 10 AS over_limit
FROM levels GROUP BY batch_id
"""

DAILY_FAILURE_RATES = f"""{WITH_ATTEMPTS}, daily AS (
    SELECT repo_slug, day, count(*) AS n_attempts, count(*) FILTER (NOT is_good) AS n_failed
    FROM attempts GROUP BY ALL
)
SELECT *, n_failed / n_attempts AS failure_rate, (
    SELECT sum(n_failed) / sum(n_attempts) FROM daily AS prior
    WHERE prior.repo_slug = daily.repo_slug AND daily.day - prior.day BETWEEN 1 AND 7
) AS prior_rate
FROM daily
"""

EXACT_DISTINCT_DOWNLOADS = f"""{WITH_ATTEMPTS}
SELECT period, count(*) AS n_rows, count(DISTINCT url) AS n_urls, count(DISTINCT content) AS n_contents
FROM (SELECT *, unnest([day::VARCHAR, strftime(day, '%Y-%m'), 'all']) AS period FROM logged WHERE is_good)
GROUP BY period
"""

SORTED_TRANSFER_VALUES = f"""{WITH_ATTEMPTS}
SELECT strftime(day, '%Y-%m') AS month, metric, list(value ORDER BY value) AS sorted_values
FROM (
    SELECT day, unnest(['elapsed_ms', 'bytes']) AS metric, unnest([elapsed_ms, octet_length(content)]) AS value
    FROM logged WHERE is_good
)
WHERE value IS NOT NULL GROUP BY ALL
"""

EXACT_URL_COUNTS = "SELECT url, count(*) AS n_rows FROM download_responses GROUP BY url"
