"""DuckDB reference query for the final hourly metrics."""

from filewharf.plans.transfers_sql import WITH_ATTEMPTS

HOURLY_DOWNLOADS = f"""{WITH_ATTEMPTS}
SELECT date_trunc('hour', make_timestamp(epoch_us(started_at))) AS hour_start, count(*) AS n_attempts,
    count(*) FILTER (attempt > 1) AS n_retries, count(*) FILTER (NOT is_good) AS n_failed,
    count(*) FILTER (http_status = 429) AS n_throttled, sum(good_bytes)::BIGINT AS bytes_ok
FROM attempts GROUP BY hour_start
"""
