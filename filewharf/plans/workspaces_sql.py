"""DuckDB SQL queries for workspace folder states."""

_FOLDER_STATES_TEMPLATE = """
WITH folders AS (
    SELECT workspace_id, folder,
        CASE WHEN regexp_full_match(catalog_name, '[A-Za-z_][A-Za-z0-9_]*')
              AND regexp_full_match(schema_name, '[A-Za-z_][A-Za-z0-9_]*')
              AND regexp_full_match(volume_name, '[A-Za-z_][A-Za-z0-9_]*')
        THEN concat_ws('/', '/Volumes', catalog_name, schema_name, volume_name, folder) END AS folder_path
    FROM (SELECT *, unnest({folders}) AS folder FROM workspaces WHERE workload = '{workload}')
), counted AS (
    SELECT *, (SELECT count(*) FROM volume_files WHERE starts_with(path, folder_path || '/')) AS n_files
    FROM folders
)
SELECT workspace_id, folder, folder_path,
    CASE WHEN folder_path IS NULL THEN 'rejected' WHEN n_files > 0 THEN 'filled' ELSE 'empty' END AS state, n_files
FROM counted
"""

DOCUMENT_FOLDER_STATES = _FOLDER_STATES_TEMPLATE.format(
    workload="documents", folders="['image', 'pdf', 'csv']"
)

FINETUNING_FOLDER_STATES = _FOLDER_STATES_TEMPLATE.format(
    workload="finetuning", folders="['train', 'eval']"
)
