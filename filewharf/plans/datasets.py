"""Train and eval datasets for fine-tuning volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filewharf.operators.splits import SPLITS, read_splits, assign_split, write_splits
from filewharf.sources.output import Output
from filewharf.sources.tables import read_table


def split_train_eval(
    spark: SparkSession, tables_dir: str, eval_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Assign each document to train or eval by hashing its text, so that duplicates never leak across splits."""
    documents = read_table(spark, tables_dir, "documents")
    return documents.select(
        "doc_id", assign_split("text", eval_fraction, seed).alias("split")
    )


def export_splits(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the labelled texts by source document and write the train and eval folders as JSON Lines.

    Returns the examples as read back from the folders.
    """
    examples = read_table(spark, tables_dir, "text_examples")
    exported_df = _export_and_read_splits(
        examples, "doc_key", Output(spark, out_dir), "json"
    )
    return exported_df.select(
        "example_id", "split", "doc_key", "lang", "category", "body", "created_at"
    )


def export_conversation_splits(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write conversations to train and eval folders as Parquet, keeping each conversation in a single split.

    Returns the turns as read back from the folders.
    """
    return _export_and_read_splits(
        read_table(spark, tables_dir, "conversations"),
        "conv_id",
        Output(spark, out_dir),
        "parquet",
    )


def split_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the examples and source documents per label in each split."""
    counts_per_key = (
        read_table(spark, tables_dir, "text_examples")
        .groupBy(
            F.coalesce("category", F.lit("unlabelled")).alias("category"), "doc_key"
        )
        .count()
        .withColumn("split", assign_split("doc_key"))
    )

    def when_in_split(split: str, column: str):
        return F.when(F.col("split") == split, F.col(column))

    counts_per_label = counts_per_key.groupBy("category").agg(
        *(
            F.zeroifnull(F.sum(when_in_split(split, "count"))).alias(f"n_{split}")
            for split in SPLITS
        ),
        *(
            F.count(when_in_split(split, "doc_key")).alias(f"n_{split}_keys")
            for split in SPLITS
        ),
    )
    return counts_per_label.withColumn(
        "eval_share", F.expr("n_eval / (n_train + n_eval)")
    )


def _export_and_read_splits(
    df: DataFrame, key: str, output: Output, file_format: str
) -> DataFrame:
    output.report(
        "split_counts",
        write_splits(
            df.withColumn("split", assign_split(key)), output.uri, file_format
        ),
    )
    return read_splits(df.sparkSession, output.uri, df.schema, file_format)
