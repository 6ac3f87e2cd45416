import json
from decimal import Decimal

from filewharf.operators.classifier import classify, fit_classifier
from filewharf.plans.datasets_sql import EXPORTED_EXAMPLES
from filewharf.plans.learning import (
    classify_pdfs,
    learn_total_extraction,
    train_text_classifier,
)
from filewharf.sources.output import Output
from tests.support.brute_force import list_volume_files, parse_pdf
from tests.support.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.support.documents import build_pdf
from tests.support.tables import read_rows, make_volume_file_row


def read_evaluation(output_dir):
    return json.loads((output_dir / "evaluation.json").read_text())


def compute_accuracy(eval_rows, label_col, prediction_col):
    labelled_pairs = [
        (row[label_col], row[prediction_col])
        for row in eval_rows
        if row[label_col] is not None
    ]
    return sum(label == predicted for label, predicted in labelled_pairs) / len(
        labelled_pairs
    )


def test_text_classifier_is_fitted_on_train_split_only(
    spark, sample_tables, make_tables, tmp_path
):
    scored_df = train_text_classifier(spark, sample_tables, tmp_path)
    eval_sql = (
        f"SELECT example_id, category FROM ({EXPORTED_EXAMPLES}) WHERE split = 'eval'"
    )
    assert_matches_sql(
        scored_df.select("example_id", "category"), eval_sql, sample_tables
    )
    eval_rows_by_id = {row.example_id: row for row in scored_df.collect()}
    assert all(
        0 <= row.confidence <= 1 and row.predicted for row in eval_rows_by_id.values()
    )
    assert (
        read_evaluation(tmp_path)["accuracy"]
        == compute_accuracy(eval_rows_by_id.values(), "category", "predicted")
        > 0.8
    )

    examples = read_rows(sample_tables, "text_examples")
    texts = [
        (example["example_id"], example["body"])
        for example in examples
        if example["example_id"] in eval_rows_by_id
    ]
    model_df = Output(spark, tmp_path).table("model").read()
    predictions = collect_rows(scored_df.drop("category"))
    assert_rows_equal(
        classify(
            spark.createDataFrame(texts, "id BIGINT, text STRING"), model_df, "id"
        ),
        predictions,
    )

    relabelled = [
        (
            {**example, "category": "leak"}
            if example["example_id"] in eval_rows_by_id
            else example
        )
        for example in examples
    ]
    assert_rows_equal(
        train_text_classifier(spark, make_tables(text_examples=relabelled)).drop(
            "category"
        ),
        predictions,
    )


def test_pdf_classifier_is_fitted_on_train_split_only(
    spark, sample_tables, make_tables, tmp_path
):
    scored_df = classify_pdfs(spark, sample_tables, tmp_path)
    files = list_volume_files(sample_tables, "pdf")
    assert_rows_equal(
        scored_df.select("path"),
        [(file["path"],) for file in files if any(parse_pdf(file["content"])[0] or [])],
    )
    eval_rows = scored_df.filter("split = 'eval'").collect()
    assert (
        read_evaluation(tmp_path)["accuracy"]
        == compute_accuracy(eval_rows, "doc_type", "predicted")
        > 0.7
    )

    eval_paths = {row.path for row in eval_rows}
    labels = [
        {**label, "doc_type": "leak"} if label["path"] in eval_paths else label
        for label in read_rows(sample_tables, "pdf_labels")
    ]
    rescored_df = classify_pdfs(
        spark, make_tables(volume_files=files, pdf_labels=labels)
    )
    assert_rows_equal(
        rescored_df.drop("doc_type"), collect_rows(scored_df.drop("doc_type"))
    )


def test_extracts_totals_from_eval_split(spark, sample_tables, tmp_path):
    eval_rows = (
        learn_total_extraction(spark, sample_tables, tmp_path)
        .filter("split = 'eval'")
        .collect()
    )
    assert (
        read_evaluation(tmp_path)["accuracy"]
        == compute_accuracy(eval_rows, "total", "predicted_total")
        > 0.9
    )


def test_total_extraction_learns_wording_from_train_labels(spark, make_tables):
    files = [
        make_volume_file_row(
            f"pdf/{n}",
            build_pdf(f"Total: {n}9.00\nZu zahlen {n}.50 netto", f"Rabatt 0.{n:02d}"),
        )
        for n in range(30)
    ]
    files.append(
        make_volume_file_row("pdf/no candidate", build_pdf("Total: 1.5 x1.50 1.50\t"))
    )

    def train_and_predict(labels):
        return learn_total_extraction(
            spark, make_tables(volume_files=files, pdf_labels=labels)
        )

    labels = [
        {"path": file["path"], "total": Decimal(f"{n}.50")}
        for n, file in enumerate(files[:30])
    ]
    scored_df = train_and_predict(labels)
    expected = [(label["path"], label["total"]) for label in labels]
    assert_rows_equal(scored_df.select("path", "predicted_total"), expected)

    eval_paths = {row.path for row in scored_df.filter("split = 'eval'").collect()}
    untrained_df = train_and_predict(
        [label for label in labels if label["path"] in eval_paths]
    )
    assert eval_paths and untrained_df.filter("predicted_total = total").isEmpty()


def test_single_class_is_always_predicted_and_empty_model_returns_nulls(spark):
    examples = [("one", "a"), ("二つ", "a"), ("", "b"), (None, "b"), ("x", None)]
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(examples)],
        "id INT, text STRING, label STRING",
    )
    scored_df = classify(df, fit_classifier(df, "label"), "id")
    assert_rows_equal(scored_df.select("predicted", "confidence"), [("a", 1.0)] * 5)
    unscored_df = classify(df, fit_classifier(df.filter("label = 'b'"), "label"), "id")
    assert_rows_equal(unscored_df.drop(*df.columns), [(None, None)] * 5)


def test_classifier_supports_thousands_of_labels(spark):
    unique_word_expr = "translate(id, '0123456789', 'abcdefghij') AS text"
    df = spark.range(2_100).selectExpr("id", unique_word_expr, "string(id) AS label")
    assert (
        classify(df, fit_classifier(df, "label"), "id")
        .filter("predicted = label")
        .count()
        == 2_100
    )


def test_out_of_vocabulary_text_gets_most_frequent_label_and_its_prior(spark):
    examples_df = spark.range(40).selectExpr(
        "id", "'known' AS text", "lpad(id, 2, '0') AS label"
    )
    unknown_df = spark.createDataFrame(
        [(1, ""), (2, None), (3, "unheard")], "id INT, text STRING"
    )
    for train_df, expected in [
        (examples_df, ("39", 0.025)),
        (examples_df.union(examples_df.filter("id = 7")), ("07", 2 / 41)),
    ]:
        assert_rows_equal(
            classify(unknown_df, fit_classifier(train_df, "label"), "id").drop("id"),
            [expected] * 3,
        )
