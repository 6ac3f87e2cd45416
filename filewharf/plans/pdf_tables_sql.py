"""DuckDB SQL reference query for field extraction. Covers plain text only, since DuckDB cannot read PDFs."""

EXAMPLE_FIELDS = r"""
WITH words AS (
    SELECT example_id,
        regexp_extract(body, '(Order|注文): ([^ \t\r\n]*)', 2) AS number,
        regexp_extract(body, '(Date|日付): ([^ \t\r\n]*)', 2) AS day,
        regexp_extract(body, '(Total|合計): ([^ \t\r\n]*)', 2) AS amount
    FROM text_examples
)
SELECT example_id,
    CASE WHEN regexp_full_match(number, '\d{1,18}') THEN number::BIGINT END AS order_no,
    CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001' THEN try_cast(day AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(amount, '\d{1,16}(\.\d\d?)?') THEN amount::DECIMAL(18, 2) END AS total
FROM words
"""
