"""Synthetic data and assertion helpers for the corpus operator tests."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filewharf.llm.tables import SCHEMAS
from tests.support.compare import assert_rows_equal, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "Ünïcödé ß İ 日本語のテキスト 🙂 e\u0301 \u00a0no\u2028break\u0085s ",
    "it's   spaced\n\n\nout,and.punctuated!?  <|endoftext|> 'll 12,345.6 \x00",
]

# Column names the operators use internally, for testing collisions with input columns.
CONFLICTING_COLUMN_NAMES = """
    words lines windows statistics doc kept n_words key keys at length start end tile label band leader head count
    digest row row_id source target order rank ids payload template tokens values joined rule _hot _salt _key_hash
""".split()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghklmnprstvz", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def create_df(spark, rows, schema_ddl="doc_id BIGINT, text STRING"):
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def edge_case_documents():
    """Return rows covering null, blank, unusual, very long and duplicate texts, a duplicate row and a null ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        "x" * 20_000,
        *(generate_text(n % 20, 10 + 37 * (n % 20)) for n in range(30)),
    ]
    return [
        *enumerate(texts),
        (12, texts[12]),
        (None, generate_text(99, 70)),
        (-5, generate_text(98, 60)),
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native(df):
    assert not any(
        node in get_executed_plan(df)
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def assert_matches_sql_columns(actual_df, sql, tables_dir):
    """Assert that the leading columns of ``actual_df`` match the result of running ``sql`` in DuckDB."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql).to_arrow_table()
    assert actual_df.columns[: expected.num_columns] == expected.column_names
    assert_rows_equal(actual_df.select(expected.column_names), collect_rows(expected))
