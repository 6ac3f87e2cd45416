"""DuckDB SQL reference queries for the end-to-end ingestion jobs."""

from filewharf.plans.ingest_steps_sql import WITH_LATEST_DOWNLOADS
from filewharf.plans.load_audits_sql import INCREMENTAL_PLAN

STORED_FILES = f"""{WITH_LATEST_DOWNLOADS}
SELECT dest_path, batch_id, url, length, sha256 FROM winners
"""

CHANGED_FILE_DOWNLOADS = f"""{WITH_LATEST_DOWNLOADS}
SELECT DISTINCT dest_path, batch_id, url, length, sha256,
    CASE WHEN reason IS NULL THEN 'ok' ELSE 'failed' END AS status, reason
FROM fetched JOIN ({INCREMENTAL_PLAN}) USING (dest_path, batch_id, url)
WHERE action <> 'skip'
"""

FILES_AFTER_UPSERT = f"""{WITH_LATEST_DOWNLOADS}
SELECT coalesce(new.dest_path, old.path) AS dest_path,
    CASE WHEN old.path IS NULL THEN 'added' WHEN new.dest_path IS NULL THEN 'kept'
         WHEN old.content = new.content THEN 'unchanged' ELSE 'replaced' END AS action,
    new.batch_id,
    octet_length(coalesce(new.content, old.content)) AS length,
    sha256(coalesce(new.content, old.content)) AS sha256
FROM winners AS new FULL JOIN volume_files AS old ON new.dest_path = old.path
"""

FILES_AFTER_RESTART = f"""{WITH_LATEST_DOWNLOADS}
SELECT dest_path, batch_id, url, length, sha256,
    CASE WHEN requested_at < TIMESTAMPTZ '2025-04-15 00:00:00+00' THEN 1 ELSE 2 END AS run_no
FROM winners
"""

LOAD_TOTALS_BY_KIND = f"""{WITH_LATEST_DOWNLOADS}, events AS (
    SELECT kind, CASE WHEN body_type = 'ARRAY' THEN 'listing' ELSE 'bad_listing' END AS event, 0 AS length
    FROM requests LEFT JOIN listings USING (batch_id, listing_url)
    UNION ALL
    SELECT kind, 'skipped', 0 FROM requests JOIN entries USING (batch_id, listing_url) WHERE url IS NULL
    UNION ALL
    SELECT kind, CASE WHEN reason IS NULL THEN 'ok' ELSE 'failed' END, length FROM fetched
)
SELECT kind,
    count(*) FILTER (event IN ('listing', 'bad_listing')) AS n_requests,
    count(*) FILTER (event = 'bad_listing') AS n_bad_listings,
    count(*) FILTER (event IN ('skipped', 'failed', 'ok')) AS n_listed,
    count(*) FILTER (event = 'skipped') AS n_skipped,
    count(*) FILTER (event = 'failed') AS n_failed,
    count(*) FILTER (event = 'ok') AS n_ok,
    sum(length)::BIGINT AS bytes_ok
FROM events GROUP BY kind
"""
