"""DuckDB reference queries for the train and eval datasets."""

_SPLIT_EXPR_TEMPLATE = "CASE WHEN ('0x' || md5('42:' || {key})[:8])::BIGINT % 10000 < 2000 THEN 'eval' ELSE 'train' END"

DOCUMENT_SPLITS = (
    f"SELECT doc_id, {_SPLIT_EXPR_TEMPLATE.format(key='text')} AS split FROM documents"
)

EXPORTED_EXAMPLES = f"""
SELECT example_id, {_SPLIT_EXPR_TEMPLATE.format(key="doc_key")} AS split, doc_key, lang, category, body, created_at
FROM text_examples
"""

EXPORTED_CONVERSATIONS = f"""
SELECT conv_id, turn, role, text, {_SPLIT_EXPR_TEMPLATE.format(key="conv_id")} AS split FROM conversations
"""

SPLIT_BALANCE = f"""
SELECT coalesce(category, 'unlabelled') AS category,
    count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'eval') AS n_eval,
    count(DISTINCT doc_key) FILTER (split = 'train') AS n_train_keys,
    count(DISTINCT doc_key) FILTER (split = 'eval') AS n_eval_keys,
    n_eval / count(*) AS eval_share
FROM ({EXPORTED_EXAMPLES}) GROUP BY 1
"""
