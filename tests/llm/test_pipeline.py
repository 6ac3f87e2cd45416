from pathlib import Path

import pytest

import corpus_pipeline
from filewharf.llm.tables import SCHEMAS
from filewharf.session import materialize, get_shared_folder
from filewharf.sources.filesystem import open_filesystem
from tests.llm.corpus import create_df, generate_text, with_conflicting_columns
from tests.support.compare import assert_rows_equal

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [(n, generate_text(n, 60 + 7 * n)) for n in range(20)] + [
    (20, generate_text(20, 30_000)),
    (None, generate_text("no id", 80)),
]
# Synthetic low-quality, duplicate and benchmark-contaminated documents.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 80).replace(" ", "### ")) for n in range(100, 110)
] + [(110, None), (111, ""), (112, "la " * 90)]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[3][1].upper()),
    (201, f"{CLEAN_DOCS[9][1]} and more"),
]
CONTAMINATED_DOCS = [(300, f"{generate_text(300, 70)} {BENCHMARK_ITEM}")]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            *CLEAN_DOCS,
            CLEAN_DOCS[5],
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
        ],
        "labels": [(n, int(n < 100), 0) for n in (*range(12), *range(100, 107))],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        create_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{tables_dir}/{name}.parquet"
        )
    return str(tables_dir)


def test_each_stage_filters_expected_documents_and_preserves_columns(spark, corpus_dir):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    expected_by_stage = [
        [*CLEAN_DOCS, CLEAN_DOCS[5], *DUPLICATE_DOCS, *CONTAMINATED_DOCS],
        CLEAN_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS,
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.columns == columns
        assert_rows_equal(docs_df.select("doc_id", "text"), expected)


def test_run_packs_only_clean_documents_and_leaves_no_intermediate_tables(
    spark, corpus_dir
):
    shared_dir = Path(open_filesystem(get_shared_folder(spark))[1])
    existing_tables = set(shared_dir.glob("*/rows-*"))
    packed_df = (
        corpus_pipeline.run(spark, corpus_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    assert len(set(shared_dir.glob("*/rows-*")) - existing_tables) == 1
    assert_rows_equal(
        packed_df.selectExpr("doc_id", "doc_tokens = `sum(length)`"),
        [(doc_id, True) for doc_id, _ in CLEAN_DOCS],
    )


def test_every_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, create_df(spark, [], SCHEMAS["documents"]), corpus_dir
        ).isEmpty()
