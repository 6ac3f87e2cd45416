"""DuckDB SQL equivalents of the volume jobs."""

_WITH_FILES = """
WITH files AS (
    SELECT *, string_split(path, '/') AS segments, segments[-2] AS kind, segments[-1] AS file_name,
        starts_with(path, '/')
            AND len([name FOR name IN segments[2:] IF name IN ('', '.', '..') OR strlen(name) > 255]) = 0 AS is_storable
    FROM volume_files
)"""

WRITE_RECEIPTS = f"""{_WITH_FILES}
SELECT path AS dest_path, CASE WHEN is_storable THEN 'written' ELSE 'refused' END AS status,
    CASE WHEN is_storable THEN octet_length(content) END AS length,
    CASE WHEN is_storable THEN sha256(content) END AS sha256
FROM files
"""

SCANNED_FILES = f"""{_WITH_FILES}
SELECT path, kind, file_name, octet_length(content) AS length, sha256(content) AS sha256
FROM files
WHERE is_storable AND kind IN ('pdf', 'image') AND file_name[-4:] IN ('.pdf', '.png', '.jpg')
  AND octet_length(content) > 0 AND file_name[1] NOT IN ('_', '.')
"""

INVENTORY_BY_FOLDER = rf"""{_WITH_FILES}
SELECT array_to_string(segments[:-2], '/') AS folder, regexp_extract(file_name, '(?s).(\.[A-Za-z0-9]+)$', 1) AS ending,
    count(*) AS n_files, sum(octet_length(content))::BIGINT AS n_bytes, max(octet_length(content)) AS max_length,
    count(*) FILTER (octet_length(content) = 0) AS n_empty, count(*) FILTER (file_name[1] IN ('_', '.')) AS n_hidden
FROM files WHERE is_storable GROUP BY ALL
"""

CATALOGUED_FILES = f"""{_WITH_FILES}
SELECT path, kind, modified_at, length, sha256(content) AS sha256 FROM files WHERE kind IN ('csv', 'pdf', 'image')
"""

FORMAT_PROBLEMS = f"""{_WITH_FILES}, formats AS (
    SELECT path, kind, hex(content) AS bytes,
        CASE WHEN bytes = '' THEN 'empty' WHEN starts_with(bytes, hex('%PDF-')) THEN 'pdf'
             WHEN starts_with(bytes, '89504E470D0A1A0A') THEN 'png' WHEN starts_with(bytes, 'FFD8FF') THEN 'jpeg'
             WHEN regexp_matches(content::VARCHAR, '(?i)^<(!doctype )?html') THEN 'html' ELSE 'other' END AS format
    FROM files WHERE kind IN ('csv', 'pdf', 'image')
)
SELECT path, kind, format,
    CASE WHEN format = 'empty' THEN 'empty' WHEN format = 'html' THEN 'error_page'
         WHEN kind <> CASE format WHEN 'pdf' THEN 'pdf' WHEN 'other' THEN 'csv' ELSE 'image' END
         THEN 'unexpected_format'
         WHEN format = 'pdf' AND NOT regexp_matches(right(bytes, 2048), '^(..)*2525454F46')
           OR format = 'png' AND NOT ends_with(bytes, '0000000049454E44AE426082')
           OR format = 'jpeg' AND NOT ends_with(bytes, 'FFD9') THEN 'truncated' END AS problem
FROM formats WHERE problem IS NOT NULL
"""

DUPLICATE_FILES = """
SELECT sha256(content) AS sha256, octet_length(content) AS length, count(*) AS n_paths,
    arg_min(path, (modified_at, path)) AS first_path, octet_length(content) * (count(*) - 1) AS wasted_bytes
FROM volume_files WHERE octet_length(content) > 0 GROUP BY content HAVING count(*) > 1
"""

FOLDER_USAGE = f"""{_WITH_FILES}
SELECT array_to_string(segments[:depth + 1], '/') AS folder, depth::INT AS depth, count(*) AS n_files,
    sum(length)::BIGINT AS n_bytes, max(length) AS max_length, max(modified_at) AS last_modified_at
FROM (SELECT *, unnest(range(len(segments) - 1)) AS depth FROM files)
WHERE folder <> '' GROUP BY ALL
"""

SAVE_LOG_STATES = """
WITH announced AS (
    SELECT '/' || rest AS path, count(*) AS n_announced, max(printed_at) AS last_printed_at
    FROM (SELECT printed_at, unnest(string_split(line, 'Saving /')[2:]) AS rest FROM (SELECT DISTINCT * FROM save_log))
    GROUP BY rest
)
SELECT path, coalesce(n_announced, 0) AS n_announced, last_printed_at,
    CASE WHEN modified_at IS NULL THEN 'missing' WHEN last_printed_at IS NULL THEN 'unannounced'
         WHEN epoch_us(last_printed_at) - epoch_us(modified_at) > 1000000 THEN 'stale' ELSE 'saved' END AS state
FROM announced FULL JOIN volume_files USING (path)
"""
