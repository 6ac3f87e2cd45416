"""DuckDB SQL reference queries for the ingestion steps. The ``WITH_*`` CTEs are chained and reused by other jobs."""

IS_GOOD = (
    "(coalesce(http_status < 400, false) AND error IS NULL AND content IS NOT NULL)"
)

BLOB_SHA = r"sha1(encode('blob ' || octet_length(content)) || '\x00'::BLOB || content)"

WITH_ENTRIES = """
WITH RECURSIVE listings AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN json_type(body) END AS body_type FROM listing_responses
), elements AS (
    SELECT batch_id, listing_url, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos
    FROM (SELECT *, json_extract(CASE WHEN body_type = 'ARRAY' THEN body END, '$[*]') AS items FROM listings)
), entries AS (
    SELECT batch_id, listing_url, pos::INT AS pos,
        CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN item ->> '$.name' END AS name,
        CASE WHEN json_type(item, '$.type') = 'VARCHAR' THEN item ->> '$.type' END AS type,
        CASE WHEN json_type(item, '$.sha') = 'VARCHAR' THEN item ->> '$.sha' END AS sha,
        CASE WHEN json_type(item, '$.url') = 'VARCHAR' THEN item ->> '$.url' END AS link,
        CASE WHEN json_type(item, '$.download_url') = 'VARCHAR' THEN item ->> '$.download_url' END AS url,
        CASE WHEN json_type(item, '$.size') LIKE '%BIGINT' THEN try_cast(item ->> '$.size' AS BIGINT) END AS size,
        CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
             WHEN NOT json_exists(item, '$.download_url') THEN 'no_key'
             WHEN url IS NULL THEN 'no_url' END AS skip_reason
    FROM elements
)"""

WITH_DOWNLOADS = f"""{WITH_ENTRIES}, requests AS (
    SELECT *, 'https://api.git.example/repos/' || owner || '/' || repo || '/contents'
        || CASE WHEN starts_with(path, '/') THEN path ELSE '/' || path END AS listing_url
    FROM load_requests
), downloads AS (
    SELECT *, string_split(url, '/')[-1] AS file_name,
        volume_path || '/' || kind || '/' || file_name AS dest_path,
        file_name NOT IN ('', '.', '..') AND strlen(file_name) <= 255 AS has_usable_name
    FROM requests JOIN entries USING (batch_id, listing_url)
    WHERE url IS NOT NULL
)"""

WITH_LATEST_DOWNLOADS = f"""{WITH_DOWNLOADS}, fetched AS (
    SELECT *,
        CASE WHEN NOT has_usable_name THEN 'bad_name'
             WHEN attempt IS NULL THEN 'no_response'
             WHEN http_status >= 400 THEN 'http_error'
             WHEN NOT {IS_GOOD} THEN 'transfer_error' END AS transfer_reason,
        CASE WHEN has_usable_name AND (contains(dest_path, chr(0)) OR list_bool_or(
            [segment = '..' OR strlen(segment) > 255 FOR segment IN string_split(dest_path, '/')]
        )) THEN 'bad_target' ELSE transfer_reason END AS reason,
        CASE WHEN reason IS NULL THEN octet_length(content) END AS length,
        CASE WHEN reason IS NULL THEN sha256(content) END AS sha256
    FROM downloads
    LEFT JOIN (SELECT DISTINCT * FROM download_responses WHERE attempt = 1) USING (batch_id, url)
), successes AS (
    SELECT * FROM fetched WHERE reason IS NULL
), winners AS (
    SELECT * FROM successes
    QUALIFY row_number() OVER (PARTITION BY dest_path ORDER BY batch_id DESC, pos DESC, url DESC, requested_at) = 1
)"""

LISTING_OUTCOMES = f"""{WITH_DOWNLOADS}
SELECT request_id, listing_url, http_status,
    CASE WHEN listing_url IS NULL THEN 'bad_request' WHEN body IS NULL THEN 'no_answer'
         WHEN body_type IS NULL THEN 'not_json' WHEN body_type <> 'ARRAY' THEN 'not_array' ELSE 'ok' END AS outcome,
    json_array_length(CASE WHEN body_type = 'ARRAY' THEN body END)::INT AS n_entries
FROM requests LEFT JOIN listings USING (batch_id, listing_url)
"""

LISTING_ENTRIES = f"""{WITH_ENTRIES}
SELECT batch_id, listing_url, pos, name, url AS download_url, skip_reason FROM entries
"""

DOWNLOADABLE_ENTRIES = f"""{WITH_DOWNLOADS}
SELECT request_id, pos, name, size, url AS download_url FROM downloads
"""

FILE_NAMES = r"""
WITH segments AS (
    SELECT DISTINCT url, string_split(regexp_extract(url, '^[^?#]*'), '/')[-1] AS segment FROM download_responses
), pieces AS (
    SELECT url, regexp_extract_all(segment, '%[0-9A-Fa-f]{2}|%|[^%]+') AS pieces FROM segments
), names AS (
    SELECT url, string_split(url, '/')[-1] AS raw_name,
        CASE WHEN NOT list_contains(pieces, '%') THEN try(decode(unhex(array_to_string(
            [CASE WHEN piece[1] = '%' THEN piece[2:] ELSE hex(piece) END FOR piece IN pieces], ''
        )))) END AS decoded_name
    FROM pieces
)
SELECT *, decoded_name IS NOT NULL AND decoded_name NOT IN ('', '.', '..') AND strlen(decoded_name) <= 255
    AND NOT regexp_matches(decoded_name, '[/\\\x00-\x1F]') AS is_safe
FROM names
"""

ROUTED_FILES = f"""{WITH_DOWNLOADS}
SELECT request_id, pos, url, dest_path, has_usable_name FROM downloads
"""

FETCH_RESULTS = f"""{WITH_LATEST_DOWNLOADS}
SELECT request_id, pos, url, dest_path, CASE WHEN transfer_reason IS NULL THEN 'ok' ELSE 'failed' END AS status,
    transfer_reason AS reason, http_status,
    CASE WHEN status = 'ok' THEN octet_length(content) END AS length,
    CASE WHEN status = 'ok' THEN sha256(content) END AS sha256
FROM fetched
"""

FAILED_DOWNLOADS = f"""{WITH_LATEST_DOWNLOADS}
SELECT request_id, pos, url, dest_path, reason, http_status FROM fetched WHERE reason IS NOT NULL
"""

LATEST_DOWNLOADS = f"""{WITH_LATEST_DOWNLOADS}
SELECT dest_path, batch_id, pos, url, length, sha256 FROM winners
"""

RETRY_OUTCOMES = f"""
WITH RECURSIVE attempts AS (
    SELECT DISTINCT batch_id, url, attempt, http_status,
        CASE WHEN {IS_GOOD} THEN sha256(content) END AS sha256,
        CASE WHEN {IS_GOOD} THEN CASE WHEN attempt = 1 THEN 'ok' ELSE 'recovered' END
             WHEN http_status BETWEEN 400 AND 499 AND http_status <> 429 THEN 'permanent'
             ELSE 'gave_up' END AS outcome
    FROM download_responses
), used AS (
    SELECT * FROM attempts WHERE attempt = 1
    UNION ALL
    SELECT retry.* FROM used JOIN attempts AS retry
        ON (retry.batch_id, retry.url, retry.attempt) = (used.batch_id, used.url, used.attempt + 1)
    WHERE used.outcome = 'gave_up' AND used.attempt < 3
)
SELECT batch_id, url, outcome, attempt AS n_attempts, http_status, sha256 FROM used
QUALIFY attempt = max(attempt) OVER (PARTITION BY batch_id, url)
"""
