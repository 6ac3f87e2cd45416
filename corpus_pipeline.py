"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, pack.

Each stage consumes the previous stage's output and processes texts of any length without truncation.
Filter stages preserve the input columns, whatever their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filewharf.llm.decontamination import drop_contaminated
from filewharf.llm.jaccard import drop_near_duplicates
from filewharf.llm.quality import filter_by_quality, learn_quality_rules
from filewharf.llm.queries import packed_pieces
from filewharf.llm.tables import read_corpus_table
from filewharf.session import materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or those learned from ``labels``, including null and empty texts.

    Each row is evaluated on its own text, so duplicate rows and null ids pass through.
    """
    return filter_by_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Among rows that share an id, the one with the minimum text is kept, so exact duplicates collapse to one
    row. Rows with a null id or no words never match and are kept.
    """
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, even with different numbers, names or units.

    Rows that share an id, including null, are kept or dropped together. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences and return the pieces. Null or empty text yields only an EOS token."""
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory.

    Once a stage's output is written, its input and intermediate tables are released.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage_fn) = stages
        return materialize_with_cleanup(
            lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
