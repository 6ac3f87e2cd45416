"""DuckDB SQL equivalents of the listing change feed and the folder traversals."""

from filewharf.plans.ingest_steps_sql import WITH_DOWNLOADS, WITH_ENTRIES

_DISTANCES_CTE = """folders AS (
    SELECT batch_id, listing_url FROM listings WHERE body_type = 'ARRAY'
), routes AS (
    SELECT batch_id, listing_url AS start, listing_url, [listing_url] AS route FROM folders
    UNION
    SELECT batch_id, start, link, list_append(route, link)
    FROM routes JOIN entries USING (batch_id, listing_url)
    WHERE type = 'dir' AND NOT list_contains(route, link)
), distances AS (
    SELECT batch_id, start, listing_url, (min(len(route)) - 1)::INT AS depth
    FROM routes JOIN folders USING (batch_id, listing_url) GROUP BY ALL
)"""

LISTING_CHANGES = f"""{WITH_ENTRIES}, steps AS (
    SELECT listing_url, batch_id, lag(batch_id) OVER (PARTITION BY listing_url ORDER BY batch_id) AS previous_batch
    FROM listings WHERE body_type = 'ARRAY' QUALIFY previous_batch IS NOT NULL
), files AS (
    SELECT listing_url, batch_id AS listed_in, name, sha FROM entries WHERE type = 'file' AND name IS NOT NULL
    QUALIFY pos = max(pos) OVER (PARTITION BY listing_url, batch_id, name)
), old AS (
    SELECT steps.*, name, sha AS old_sha, true AS was_there
    FROM steps JOIN files ON files.listing_url = steps.listing_url AND listed_in = previous_batch
), new AS (
    SELECT steps.*, name, sha AS new_sha, true AS is_there
    FROM steps JOIN files ON files.listing_url = steps.listing_url AND listed_in = batch_id
)
SELECT listing_url, batch_id, name, previous_batch,
    CASE WHEN was_there IS NULL THEN 'added' WHEN is_there IS NULL THEN 'removed'
         WHEN old_sha <> new_sha THEN 'modified' END AS change_type,
    old_sha, new_sha
FROM old FULL JOIN new USING (listing_url, batch_id, previous_batch, name)
WHERE change_type IS NOT NULL
"""

FILES_BELOW_REQUESTS = f"""{WITH_DOWNLOADS}, {_DISTANCES_CTE}
SELECT request_id, url, depth, listing_url
FROM (SELECT request_id, batch_id, listing_url AS start FROM requests)
JOIN distances USING (batch_id, start) JOIN entries USING (batch_id, listing_url)
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id, url ORDER BY depth, listing_url) = 1
"""

FOLDER_TREE_SIZES = f"""{WITH_ENTRIES}, {_DISTANCES_CTE}
SELECT batch_id, start AS listing_url, count(DISTINCT distances.listing_url) AS n_folders, count(pos) AS n_files,
    try_cast(coalesce(sum(size), 0) AS BIGINT) AS n_bytes, max(depth) AS max_depth
FROM distances LEFT JOIN (SELECT * FROM entries WHERE type = 'file') USING (batch_id, listing_url)
GROUP BY batch_id, start
"""
