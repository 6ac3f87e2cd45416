"""DuckDB reference query for the files that remain overdue."""

from filewharf.plans.ingest_steps_sql import IS_GOOD, WITH_DOWNLOADS

OVERDUE_DOWNLOADS = f"""{WITH_DOWNLOADS}
SELECT DISTINCT batch_id, listing_url, url, received_at + INTERVAL 10 MINUTE AS due_at
FROM downloads JOIN listings USING (batch_id, listing_url)
WHERE NOT EXISTS (
    FROM download_responses AS response
    WHERE response.batch_id = downloads.batch_id AND response.url = downloads.url AND {IS_GOOD}
      AND started_at BETWEEN received_at AND received_at + INTERVAL 10 MINUTE
)
"""
