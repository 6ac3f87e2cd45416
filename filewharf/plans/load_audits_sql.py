"""DuckDB SQL reference queries for the load audits."""

from filewharf.plans.ingest_steps_sql import (
    BLOB_SHA,
    WITH_DOWNLOADS,
    WITH_LATEST_DOWNLOADS,
)

INCREMENTAL_PLAN = f"""{WITH_DOWNLOADS}
SELECT dest_path, batch_id, url, sha AS listed_sha, {BLOB_SHA} AS stored_sha,
    CASE WHEN stored_sha IS NULL THEN 'new' WHEN stored_sha = sha THEN 'skip' ELSE 'refresh' END AS action
FROM downloads LEFT JOIN volume_files ON volume_files.path = dest_path
WHERE has_usable_name
QUALIFY row_number() OVER (PARTITION BY dest_path ORDER BY batch_id DESC, pos DESC, url DESC, request_id DESC) = 1
"""

DOWNLOAD_VALIDATION_RESULTS = f"""{WITH_LATEST_DOWNLOADS}
SELECT request_id, pos, dest_path, length, size AS listed_size,
    CASE WHEN size <> length THEN 'wrong_size' WHEN sha IS NULL THEN 'unchecked'
         WHEN sha <> {BLOB_SHA} THEN 'wrong_sha' ELSE 'verified' END AS verdict
FROM successes
"""

COLLIDING_PATHS = f"""{WITH_LATEST_DOWNLOADS}
SELECT dest_path, count(DISTINCT url) AS n_urls, count(DISTINCT content) AS n_contents,
    bool_or(urls_in_batch > 1) AS same_batch, arg_max(url, (batch_id, pos, url)) AS winner_url
FROM (SELECT *, count(DISTINCT url) OVER (PARTITION BY dest_path, batch_id) AS urls_in_batch FROM successes)
GROUP BY dest_path HAVING n_urls > 1
"""

FAILING_PATHS = f"""{WITH_LATEST_DOWNLOADS}, attempts AS (
    SELECT *, max(batch_id) FILTER (reason IS NULL) OVER (PARTITION BY dest_path) AS last_ok_batch
    FROM fetched WHERE has_usable_name
)
SELECT dest_path, arg_max(url, (batch_id, pos, url)) AS url, max(batch_id) AS last_batch, last_ok_batch,
    count(DISTINCT batch_id) FILTER (last_ok_batch IS NULL OR batch_id > last_ok_batch) AS n_failed_batches,
    CASE WHEN last_ok_batch IS NOT NULL OR dest_path IN (SELECT path FROM volume_files)
         THEN 'stale' ELSE 'missing' END AS state
FROM attempts GROUP BY dest_path, last_ok_batch HAVING last_batch IS DISTINCT FROM last_ok_batch
"""

FILE_VERSIONS = f"""{WITH_LATEST_DOWNLOADS}, saves AS (
    SELECT * FROM successes
    QUALIFY row_number() OVER (PARTITION BY dest_path, batch_id ORDER BY pos DESC, url DESC) = 1
), marked AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY dest_path ORDER BY batch_id) AS is_new
    FROM saves
), numbered AS (
    SELECT *, (sum(is_new::INT) OVER (PARTITION BY dest_path ORDER BY batch_id))::INT AS version_no FROM marked
)
SELECT dest_path, version_no, min(batch_id) AS from_batch,
    lead(min(batch_id)) OVER (PARTITION BY dest_path ORDER BY version_no) AS to_batch,
    count(*) AS n_batches, length, sha256
FROM numbered GROUP BY dest_path, version_no, length, sha256
"""

UNLISTED_FILES = f"""{WITH_DOWNLOADS}, sources AS (
    SELECT volume_path, kind, listing_url, max(batch_id) AS batch_id
    FROM requests JOIN listings USING (batch_id, listing_url) WHERE body_type = 'ARRAY' GROUP BY ALL
)
SELECT path, length, modified_at, path IN (SELECT dest_path FROM downloads) AS was_listed
FROM volume_files
WHERE regexp_replace(path, '[^/]*$', '') IN (SELECT volume_path || '/' || kind || '/' FROM sources)
  AND path NOT IN (SELECT dest_path FROM downloads JOIN sources USING (volume_path, kind, listing_url, batch_id))
"""
