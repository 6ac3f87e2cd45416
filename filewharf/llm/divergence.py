"""Compute term distribution distances between the sources of each language, and their distinctive terms.

Each source assigns a smoothed share to every term in its language's vocabulary. Most terms have a
count of zero and get the source's baseline share, so only the remaining terms are stored, as postings.
The distance between two sources is computed from the baselines alone, then corrected for the terms
in each source and again for the terms they have in common.

The last correction is a sparse matrix product, computed row by row as in Gustavson, "Two fast
algorithms for sparse matrices" (1978): each source scatters its terms through the term-major index
into a dense accumulator with one entry per peer. Pairs of postings are never materialized as rows. The
vocabulary is hash-partitioned into blocks of bounded size, so a large language or source is spread
across as many tasks as needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filewharf.llm.terms import count_terms
from filewharf.operators.common import lookup, salted_lookup
from filewharf.session import materialize

SCALE = 1_000_000_000

_GROUP_KEY = ["lang", "source"]
_MIN_BLOCK_POSTINGS = 5_000


class SourceProfiles:
    """Smoothed term shares for each (lang, source) group of ``docs``, tokenized by ``count_terms``.

    A language's vocabulary is the V terms that occur in at least ``min_docs`` of its rows. In a group or
    language with N occurrences of vocabulary terms, a term occurring ``count`` times has the integer share
    ``1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))``. All arithmetic is exact.

    A null text, lang or source is treated as an empty string, and a group without terms has only its
    baseline. Long texts are not truncated. Ids are ignored, so duplicate rows are each counted. Extra
    columns are ignored regardless of name, and empty input returns an empty result.
    """

    def __init__(self, docs: DataFrame, min_docs: int = 30, smoothing: int = 5):
        if smoothing < 1:
            raise ValueError(f"smoothing must be at least 1, not {smoothing}")
        docs = docs.select(
            *(F.coalesce(name, F.lit("")).alias(name) for name in _GROUP_KEY), "text"
        )

        # Counts are pre-aggregated to one row per term and source, so frequent terms do not skew this window.
        term_window = Window.partitionBy("lang", "term")
        counts = count_terms(docs, *_GROUP_KEY).withColumns(
            {
                "lang_n": F.sum("n").over(term_window),
                "n_docs": F.sum("n_docs").over(term_window),
            }
        )
        counts = materialize(counts.filter(F.col("n_docs") >= min_docs).drop("n_docs"))

        lang_stats = counts.groupBy("lang").agg(
            F.count_distinct("term").alias("n_terms"),
            F.sum("n").alias("lang_total"),
            F.count("*").alias("n_postings"),
        )
        occurrences = counts.select(*_GROUP_KEY, "n").union(
            docs.select(*_GROUP_KEY, F.lit(0))
        )
        totals = occurrences.groupBy(_GROUP_KEY).agg(F.sum("n").alias("total"))
        groups = materialize(lookup(totals, lang_stats, ["lang"]).fillna(0))

        def smoothed_share(count: str, total: str) -> Column:
            numerator = f"CAST({count} + {smoothing} AS DECIMAL(20)) * {SCALE}"
            return F.expr(
                f"1 + {numerator} DIV greatest({total} + {smoothing} * n_terms, 1)"
            )

        self.groups = groups.select(
            *_GROUP_KEY, smoothed_share("0", "total").alias("baseline"), "n_postings"
        )
        self.postings = materialize(
            salted_lookup(counts, groups, _GROUP_KEY, ["term"], "inner").select(
                *_GROUP_KEY,
                "term",
                smoothed_share("n", "total").alias("share"),
                smoothed_share("lang_n", "lang_total").alias("lang_share"),
            )
        )

    def distances(self, max_block_postings: int = 2_000_000) -> DataFrame:
        """Return the ``distance`` and 1-based ``rank`` of every ``peer`` source in each group's language.

        This is the L1 distance between their shares, so it ranges from 0 to about twice ``SCALE``, and is 0
        for a language without terms. Peers are ranked by descending distance, with ties broken by name.
        """
        # Each block emits one row per source pair, so it should hold at least that many postings.
        n_pairs = F.pow(F.count("*").over(Window.partitionBy("lang")), 2)
        block_size = F.least(
            F.greatest(n_pairs, F.lit(_MIN_BLOCK_POSTINGS)), F.lit(max_block_postings)
        )
        groups = self.groups.withColumn(
            "n_blocks", F.floor(F.col("n_postings") / block_size) + 1
        )
        block_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias(
            "block"
        )
        baselines = groups.select(
            *_GROUP_KEY, F.col("baseline").alias("share"), block_ids
        )
        postings = salted_lookup(
            self.postings, groups, _GROUP_KEY, ["term"], "inner"
        ).select(
            *_GROUP_KEY,
            "term",
            "share",
            F.pmod(F.xxhash64(F.lit("block"), "term"), "n_blocks").alias("block"),
        )
        blocks = postings.unionByName(baselines, allowMissingColumns=True).groupBy(
            "lang", "block"
        )
        partial_distances = blocks.applyInArrow(
            _compute_partial_distances,
            "lang STRING, source STRING, peer STRING, part BIGINT",
        )

        pair_key = F.least("source", "peer").alias("one"), F.greatest(
            "source", "peer"
        ).alias("other")
        pair_distances = partial_distances.groupBy("lang", *pair_key).agg(
            F.sum("part").alias("distance")
        )
        symmetric_distances = pair_distances.selectExpr(
            "lang", "stack(2, one, other, other, one) AS (source, peer)", "distance"
        )
        return _add_rank(symmetric_distances, "distance", "peer")

    def distinctive_terms(self, top_k: int = 50) -> DataFrame:
        """Return each group's ``top_k`` terms by ``excess`` share over the language's, with ties broken by term."""
        overrepresented = self.postings.selectExpr(
            *_GROUP_KEY, "term", "share - lang_share AS excess"
        ).filter("excess > 0")
        # Spark also applies the rank limit before the shuffle, so no single task receives all of a group's terms.
        return _add_rank(overrepresented, "excess", "term").filter(
            F.col("rank") <= top_k
        )

    def contrast(self, source: str, peer: str) -> DataFrame:
        """Break down the distance between two sources by term, for each language that has both.

        Returns one row per ``lang`` and vocabulary ``term``, with the source's ``share``, the ``peer_share``
        and their absolute difference ``gap``. The gaps of a language sum to the distance.
        """

        def value_for_source(source_name: str, value_col: str) -> Column:
            return F.max(F.when(F.col("source") == source_name, F.col(value_col)))

        baselines = self.groups.groupBy("lang").agg(
            value_for_source(source, "baseline"), value_for_source(peer, "baseline")
        )
        shares = self.postings.groupBy("lang", "term").agg(
            value_for_source(source, "share"), value_for_source(peer, "share")
        )
        baselines = baselines.toDF("lang", "baseline", "peer_baseline").dropna()
        joined = salted_lookup(
            shares.toDF("lang", "term", "share", "peer_share"),
            baselines,
            ["lang"],
            ["term"],
            "inner",
        )
        share = F.coalesce("share", "baseline")
        peer_share = F.coalesce("peer_share", "peer_baseline")
        gap = F.abs(share - peer_share)
        return joined.select(
            "lang",
            "term",
            share.alias("share"),
            peer_share.alias("peer_share"),
            gap.alias("gap"),
        )


def _add_rank(df: DataFrame, value_col: str, tiebreak_col: str) -> DataFrame:
    return df.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(_GROUP_KEY).orderBy(F.desc(value_col), tiebreak_col)
        ),
    )


def _compute_partial_distances(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each source's partial distance to every peer for one block. The (peer, source) row holds the remainder."""
    block = pa.Table.from_batches(batches)
    baseline_rows = (
        block.filter(pc.is_null(block["term"])).sort_by("source").combine_chunks()
    )
    postings = block.filter(pc.is_valid(block["term"]))
    source_names = baseline_rows["source"].chunk(0)
    baselines = baseline_rows["share"].to_numpy()

    encoded_terms = postings["term"].combine_chunks().dictionary_encode()
    term_ids = encoded_terms.indices.to_numpy()
    source_ids = pc.index_in(postings["source"], source_names).to_numpy()
    term_major = np.lexsort((source_ids, term_ids))
    term_ids = term_ids[term_major]
    source_ids = source_ids[term_major]
    shares = postings["share"].to_numpy()[term_major]
    n_later_peers = (
        np.searchsorted(term_ids, term_ids, side="right") - np.arange(len(term_ids)) - 1
    )
    indices_by_source = np.split(
        np.lexsort((shares, source_ids)),
        np.bincount(source_ids, minlength=len(source_names)).cumsum()[:-1],
    )

    for source_id, indices in enumerate(indices_by_source):
        baseline_gaps = np.abs(baselines - baselines[source_id])
        accumulator = (
            _sum_absolute_deviations(shares[indices], baselines)
            - len(indices) * baseline_gaps
        )
        # Only the lower-indexed source of a pair adds the symmetric contributions, to avoid double counting.
        accumulator[source_id + 1 :] += (
            len(encoded_terms.dictionary) * baseline_gaps[source_id + 1 :]
        )
        peer_indices = _concat_ranges(indices + 1, n_later_peers[indices])
        peer_ids = source_ids[peer_indices]
        source_shares = np.repeat(shares[indices], n_later_peers[indices])
        peer_shares = shares[peer_indices]
        baseline_estimate = (
            np.abs(source_shares - baselines[peer_ids])
            + np.abs(peer_shares - baselines[source_id])
            - baseline_gaps[peer_ids]
        )
        np.add.at(
            accumulator,
            peer_ids,
            np.abs(source_shares - peer_shares) - baseline_estimate,
        )

        group_cols = {
            "lang": baseline_rows["lang"].chunk(0),
            "source": pa.repeat(source_names[source_id], len(source_names)),
        }
        yield pa.record_batch(
            {**group_cols, "peer": source_names, "part": accumulator}
        ).filter(np.arange(len(source_names)) != source_id)


def _sum_absolute_deviations(
    sorted_values: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """For each of ``points``, return the sum of its absolute differences from ``sorted_values`` (ascending)."""
    prefix_sums = np.concatenate(([0], sorted_values.cumsum()))
    n_below = np.searchsorted(sorted_values, points)
    return (
        points * (2 * n_below - len(sorted_values))
        + prefix_sums[-1]
        - 2 * prefix_sums[n_below]
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(
        lengths.sum()
    )
