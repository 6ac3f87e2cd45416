"""DuckDB reference query for the final state of the streaming load."""

from filewharf.plans.ingest_steps_sql import WITH_LATEST_DOWNLOADS

STORED_FILES_WITH_SAVE_COUNTS = f"""{WITH_LATEST_DOWNLOADS}
SELECT dest_path, batch_id, url, length, sha256, n_saves
FROM winners JOIN (SELECT dest_path, count(*) AS n_saves FROM successes GROUP BY dest_path) USING (dest_path)
"""
