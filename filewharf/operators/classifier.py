"""A nearest-centroid text classifier for languages written with or without spaces.

The model is a table with one ``weight`` per co-occurring ``label`` and ``term``. Fitting is an
aggregation and prediction is a join, so neither the labels nor the vocabulary need to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filewharf.operators.common import salted_lookup, with_expensive_column
from filewharf.session import materialize

# Kana and kanji are written without spaces, so split them into overlapping n-grams of up to three characters.
_CJK_NGRAM_PATTERN = r"(?=([\u3040-\u9fff]{2,3}))."
# Match words and punctuation. Numbers are skipped because they carry little signal about the category.
_TERM_PATTERN = r"\p{L}+|[^\s\p{L}\p{N}]"
# Sentinel term that never occurs in a text. Its weights are the class priors.
_PRIOR_TERM = ""
# Decimal sums are order-independent, so identical texts get identical predictions.
_EXACT_DECIMAL_TYPE = "decimal(18,12)"


def _extract_terms() -> Column:
    segmented_text = F.regexp_replace(
        F.lower(F.coalesce("text", F.lit(""))), _CJK_NGRAM_PATTERN, " $1 "
    )
    return F.array_distinct(
        F.regexp_extract_all(segmented_text, F.lit(_TERM_PATTERN), 0)
    )


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast(_EXACT_DECIMAL_TYPE)).cast("double")


def fit_classifier(examples: DataFrame, label_col: str) -> DataFrame:
    """Fit one centroid per label: the mean of its examples' term vectors, IDF-weighted and L2-normalised.

    Examples with no ``text`` or no label are ignored. If none remain, the model is empty.
    """
    examples = examples.select("text", F.col(label_col).alias("label")).filter(
        "label IS NOT NULL AND text != ''"
    )
    label_counts = materialize(examples.groupBy("label").count())
    n_examples = label_counts.agg(F.sum("count")).first()[0] or 1

    occurrences = with_expensive_column(examples, "terms", _extract_terms()).withColumn(
        "term", F.explode("terms")
    )
    mean = (_exact_sum(1 / F.sqrt(F.size("terms"))) / n_examples).alias("mean")
    means = materialize(
        occurrences.groupBy("label", "term").agg(F.count("*").alias("n"), mean)
    )
    idf = means.groupBy("term").agg(F.log1p(n_examples / F.sum("n")).alias("rarity"))
    centroids = salted_lookup(means, idf, ["term"], ["label"], "inner")
    centroids = materialize(
        centroids.select(
            "label", "term", "rarity", (F.col("mean") * F.col("rarity")).alias("value")
        )
    )

    sum_of_squares = F.sum(F.pow("value", 2).cast("decimal(38,30)"))
    norms = centroids.groupBy("label").agg(F.sqrt(sum_of_squares).alias("length"))
    # Multiply by IDF (``rarity``) a second time to fold in the weighting of the text being classified.
    weight = (
        (F.col("value") / F.col("length") * F.col("rarity"))
        .cast(_EXACT_DECIMAL_TYPE)
        .alias("weight")
    )
    weights = salted_lookup(centroids, norms, ["label"], ["term"], "inner").select(
        "label", "term", weight
    )
    return weights.union(
        label_counts.select(
            "label",
            F.lit(_PRIOR_TERM),
            (F.col("count") / n_examples).cast(_EXACT_DECIMAL_TYPE),
        )
    )


def classify(df: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """Replace ``text`` with the ``predicted`` label and its ``confidence``, its fraction of all labels' total score.

    ``key`` must uniquely identify each row. A text with no known terms falls back to the majority class,
    with its prior as the confidence. Ties go to the greatest label, and an empty model yields nulls.
    """
    majority_class = (
        model.filter(F.col("term") == _PRIOR_TERM)
        .agg(F.max(F.struct("weight", "label")))
        .first()[0]
    )
    fallback = (
        {"predicted": majority_class.label, "confidence": float(majority_class.weight)}
        if majority_class
        else {}
    )
    terms = materialize(df.select(key, F.explode(_extract_terms()).alias("term")))
    matched = salted_lookup(terms, model, ["term"], [key], "inner")
    scores = matched.groupBy(key, "label").agg(F.sum("weight").alias("score"))
    predictions = scores.groupBy(key).agg(
        F.max(F.struct("score", "label"))["label"].alias("predicted"),
        F.zeroifnull(F.try_divide(F.max("score").cast("double"), F.sum("score"))).alias(
            "confidence"
        ),
    )
    prediction_cols = (
        F.coalesce(name, F.lit(fallback.get(name))).alias(name)
        for name in ("predicted", "confidence")
    )
    return df.join(predictions, key, "left").select(
        *df.drop("text").columns, *prediction_cols
    )
