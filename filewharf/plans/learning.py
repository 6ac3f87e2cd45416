"""Jobs that fit models on the train split and evaluate them on the eval split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filewharf.operators.amounts import (
    extract_amount_features,
    fit_feature_weights,
    predict_totals,
)
from filewharf.operators.classifier import classify, fit_classifier
from filewharf.operators.pdfs import document_text
from filewharf.operators.splits import assign_split
from filewharf.plans.pdf_tables import read_stored_pdfs
from filewharf.session import materialize
from filewharf.sources.output import Output
from filewharf.sources.tables import read_table


def train_text_classifier(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the labelled text bodies and predict categories for the eval split.

    Writes the ``model`` table, the ``confusion`` table (counts per label and prediction) and
    the ``evaluation`` report.
    """
    output = Output(spark, out_dir)
    examples = read_table(spark, tables_dir, "text_examples").select(
        "example_id",
        "category",
        F.col("body").alias("text"),
        assign_split("doc_key").alias("split"),
    )
    model = output.table("model").write(
        fit_classifier(examples.filter("split = 'train'"), "category")
    )
    predictions = classify(
        examples.filter("split = 'eval'").drop("split"), model, "example_id"
    )
    predictions = output.table("predictions").write(predictions)
    output.table("confusion").write(
        predictions.groupBy("category", "predicted").agg(
            F.count("*").alias("n_examples")
        )
    )
    output.report("evaluation", _compute_accuracy(predictions, "category", "predicted"))
    return predictions


def classify_pdfs(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a document type classifier on the labelled training files and classify every PDF that has text."""
    output = Output(spark, out_dir)
    documents = materialize(_read_labelled_pdfs(spark, tables_dir).drop("total"))
    model = output.table("model").write(
        fit_classifier(documents.filter("split = 'train'"), "doc_type")
    )
    predictions = output.table("predictions").write(
        classify(documents, model, "path").drop("confidence")
    )
    output.report(
        "evaluation",
        _compute_accuracy(
            predictions.filter("split = 'eval'"), "doc_type", "predicted"
        ),
    )
    return predictions


def learn_total_extraction(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a model on the labelled training files to predict which amount is a PDF's total, regardless of wording.

    The learned feature weights are written to the ``cue_weights`` table.
    """
    output = Output(spark, out_dir)
    document_columns = ["path", "split", "total"]
    features = materialize(
        extract_amount_features(
            _read_labelled_pdfs(spark, tables_dir), *document_columns
        )
    )
    weights = output.table("cue_weights").write(
        fit_feature_weights(features.filter("split = 'train'"))
    )
    predictions = output.table("predictions").write(
        predict_totals(features, weights, *document_columns)
    )
    output.report(
        "evaluation",
        _compute_accuracy(
            predictions.filter("split = 'eval'"), "total", "predicted_total"
        ),
    )
    return predictions


def _read_labelled_pdfs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the PDFs that have at least one non-empty page, with their split and any labels."""
    pdfs = read_stored_pdfs(spark, tables_dir).filter(
        F.exists("pages", lambda page: page != "")
    )
    documents = pdfs.select(
        "path", assign_split("path").alias("split"), document_text().alias("text")
    )
    return documents.join(read_table(spark, tables_dir, "pdf_labels"), "path", "left")


def _compute_accuracy(eval_df: DataFrame, label_col: str, prediction_col: str) -> dict:
    n_labelled, n_correct = eval_df.agg(
        F.count(label_col), F.count_if(F.col(label_col) == F.col(prediction_col))
    ).first()
    return {
        "n_labelled": n_labelled,
        "n_right": n_correct,
        "accuracy": n_correct / n_labelled if n_labelled else None,
    }
