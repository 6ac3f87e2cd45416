"""Predict which amount in a document is its total, using weights learned from labelled documents.

Each amount is scored by its context features (the ``cue`` column): the neighbouring words on its line.
A feature's weight is the log odds that it marked the total in training. Unseen features have zero
weight, so they outrank features known to mark other amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filewharf.operators.common import salted_lookup, with_expensive_column
from filewharf.operators.pdfs import AMOUNT_PATTERN


def extract_amount_features(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per feature (``cue``) of each ``amount`` in ``text``. ``place`` distinguishes repeated amounts."""
    lines = documents.select(
        *keep_cols, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = with_expensive_column(
        lines.filter(F.col("line").rlike(AMOUNT_PATTERN)),
        "words",
        F.split("line", " +"),
    )

    def build_candidate(word: Column, index: Column) -> Column:
        second_prev_word, prev_word, next_word = (
            F.coalesce(F.get("words", index + offset), F.lit(""))
            for offset in (-2, -1, 1)
        )
        features = F.array(
            F.concat_ws(" ", F.lit("after:"), prev_word),
            F.concat_ws(" ", F.lit("after both:"), second_prev_word, prev_word),
            F.concat_ws(" ", F.lit("before:"), next_word),
        )
        candidate = F.struct(
            index.alias("word_no"),
            word.cast("decimal(18,2)").alias("amount"),
            features.alias("cues"),
        )
        return F.when(word.rlike(rf"\A{AMOUNT_PATTERN}\z"), candidate)

    candidates = lines.select(
        *keep_cols,
        "line_no",
        F.inline(F.array_compact(F.transform("words", build_candidate))),
    )
    features = candidates.select(
        *keep_cols,
        F.struct("line_no", "word_no").alias("place"),
        "amount",
        F.explode("cues").alias("cue"),
    )
    return features.withColumn("cue", F.regexp_replace("cue", "[0-9]+", "0"))


def fit_feature_weights(features: DataFrame) -> DataFrame:
    """Compute each feature's ``weight`` from feature rows that include their document's labelled ``total``."""
    is_total = F.col("amount") == F.col("total")
    log_odds = F.log((F.count_if(is_total) + 0.5) / (F.count_if(~is_total) + 0.5))
    # Decimal sums are order-independent, so identical texts get identical predictions.
    return (
        features.filter("total IS NOT NULL")
        .groupBy("cue")
        .agg(log_odds.cast("decimal(8,4)").alias("weight"))
    )


def predict_totals(
    features: DataFrame, weights: DataFrame, *document_key: str
) -> DataFrame:
    """Return each document's highest-scoring amount as ``predicted_total``. Ties go to the largest amount."""
    scores = (
        salted_lookup(features, weights, ["cue"], [*document_key, "place"])
        .groupBy(*document_key, "place", "amount")
        .agg(F.sum(F.zeroifnull("weight")).alias("score"))
    )
    return scores.groupBy(*document_key).agg(
        F.max(F.struct("score", "amount"))["amount"].alias("predicted_total")
    )
