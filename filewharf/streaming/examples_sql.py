"""DuckDB reference query for the final contents of the streamed train and eval splits."""

from filewharf.plans.datasets_sql import EXPORTED_EXAMPLES

EXPORTED_EXAMPLE_SIZES = f"SELECT example_id, split, doc_key, length(body) AS n_chars FROM ({EXPORTED_EXAMPLES})"
