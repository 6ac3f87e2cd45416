"""A Bloom filter built from Spark expressions, to prefilter a scan before an exact join with any number of keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BYTES = 128 << 20

_WORDS_PER_PAGE, _BITS_PER_KEY = 64, 4


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` (a 64-bit hash) is in ``keys_df``, plus some false positives.

    ``keys_df`` should hold distinct keys. Each key sets four bits in a single word. The filter allocates
    one word per key up to ``max_bytes``, and is the only data broadcast. The false positive rate is
    about 1 in 5,000 at eight bytes per key, and 1 in 30 at one byte per key.
    """
    n_pages = max(
        1,
        min(
            math.ceil(keys_df.count() / _WORDS_PER_PAGE),
            max_bytes // (8 * _WORDS_PER_PAGE),
        ),
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(key >> {6 * i} & 63))" for i in range(_BITS_PER_KEY)
        )
    )
    word_index = F.expr(f"int(pmod(key >> {6 * _BITS_PER_KEY}, {_WORDS_PER_PAGE}))")
    page_index = F.expr(f"pmod(key >> {6 * _BITS_PER_KEY + 6}, {n_pages})").alias(
        "_page"
    )

    words_df = keys_df.groupBy(page_index, word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    pages_df = words_df.groupBy("_page").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("set")
    )
    dense_words = F.transform(
        F.sequence(F.lit(0), F.lit(_WORDS_PER_PAGE - 1)),
        lambda i: F.zeroifnull(F.col("set")[i]),
    )
    joined_df = df.select("*", page_index).join(
        F.broadcast(pages_df.select("_page", dense_words.alias("_words"))), "_page"
    )
    return joined_df.filter(F.col("_words")[word_index].bitwiseAND(mask) == mask).drop(
        "_page", "_words"
    )
