"""Audit the removals, redundancy and cost of each filter in a pipeline, across all filter orderings.

The texts are scanned once, and each filter writes a table of the ids that fail it. Everything else is
computed by anti and semi joins against those tables. The result of a step depends on which filters ran
before it but not on their order, so the joins enumerate filter subsets (prefixes, encoded as bitmasks):
five filters have 32 subsets, compared with 600 steps across their 120 orderings.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, reduce
from itertools import permutations
from math import factorial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filewharf.operators.common import salted_lookup, with_expensive_column
from filewharf.session import materialize
from filewharf.sources.output import Output

_REMOVAL_COUNT_COLUMNS = ["removed", "good_lost", "toxic_lost"]


class Filter(NamedTuple):
    """A document filter, defined by a per-document metric and a function that selects the failures.

    ``measure`` is an expression over the ``text`` and ``words`` columns. ``failing`` receives the ``doc_id``
    and ``measure`` of all documents and returns the rows that fail: by default, those where it is true.
    """

    measure: Column
    failing: Callable[[DataFrame], DataFrame] = lambda measured_df: measured_df.filter(
        "measure"
    )


def too_short(min_words: int) -> Filter:
    return Filter(F.size("words") < min_words)


def too_repetitive(min_distinct_percent: int) -> Filter:
    return Filter(
        _multiply_as_bigint(F.size(F.array_distinct("words")), 100)
        < _multiply_as_bigint(F.size("words"), min_distinct_percent)
    )


def too_many_capitals(max_percent: int) -> Filter:
    return Filter(
        _multiply_as_bigint(F.regexp_count("text", F.lit("[A-Z]")), 100)
        > _multiply_as_bigint(F.length("text"), max_percent)
    )


def matches_pattern(pattern: str) -> Filter:
    return Filter(F.col("text").rlike(pattern))


def duplicate_text() -> Filter:
    """Build a filter that rejects texts also present under a smaller ``doc_id``. Null ids are ignored."""

    def find_duplicates(measured_df: DataFrame) -> DataFrame:
        # Including the id in the join key avoids skew by spreading copies of the same text across tasks.
        min_ids_df = measured_df.groupBy("measure").agg(F.min("doc_id").alias("doc_id"))
        return measured_df.filter("doc_id IS NOT NULL").join(
            min_ids_df, ["measure", "doc_id"], "left_anti"
        )

    return Filter(F.unhex(F.sha2("text", 256)), find_duplicates)


def _multiply_as_bigint(count: Column, factor: int) -> Column:
    return count.cast("bigint") * factor


def _explode_values(
    df: DataFrame, column_name: str, values: Sequence[int]
) -> DataFrame:
    return df.withColumn(column_name, F.explode(F.lit(list(values))))


class FilterAudit:
    """Audit the named ``filters`` against ``docs`` (doc_id, text and the column named by ``part``).

    ``documents`` assigns each row a ``row_id``. ``failing`` maps each filter to the ``row_id`` and
    ``doc_id`` of its failures, which are written to ``failing/{name}`` in ``output``. A document is good
    or toxic if any row of ``labels`` (doc_id, quality, toxic) with its id has 1 in the respective column.

    A null text or part is treated as an empty string, and texts are never truncated. Duplicate rows
    and rows with a null id each count as a separate document. Extra columns are ignored regardless of
    their names, and empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        filters: Mapping[str, Filter],
        labels: DataFrame,
        part: str = "source",
        output: Output | None = None,
    ):
        if not filters:
            raise ValueError("An audit needs at least one filter")
        output = output or Output(docs.sparkSession)
        self.bits = {name: 1 << index for index, name in enumerate(filters)}

        text_col, part_col = (
            F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("text", part)
        )
        texts_df = docs.select("doc_id", text_col.alias("text"), part_col.alias("part"))
        texts_df = with_expensive_column(
            texts_df,
            "words",
            F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0),
        )
        measure_cols = (
            rule.measure.alias(f"measure{self.bits[name]}")
            for name, rule in filters.items()
        )
        measured_df = texts_df.select("doc_id", "part", *measure_cols)
        measured_df = materialize(
            measured_df.withColumn("row_id", F.monotonically_increasing_id())
        )

        self.failing = {}
        for name, rule in filters.items():
            failed_df = rule.failing(
                measured_df.selectExpr(
                    "row_id", "doc_id", f"measure{self.bits[name]} AS measure"
                )
            )
            self.failing[name] = output.table(f"failing/{name}").write(
                failed_df.select("row_id", "doc_id")
            )

        label_flags_df = labels.groupBy("doc_id").agg(
            F.bool_or(F.col("quality") == 1).alias("is_good"),
            F.bool_or(F.col("toxic") == 1).alias("is_toxic"),
        )
        row_ids_df = measured_df.select("row_id", "doc_id", "part")
        self.documents = materialize(
            salted_lookup(row_ids_df, label_flags_df, ["doc_id"], ["row_id"])
        )

    def survivors(self, filter_names: Sequence[str]) -> DataFrame:
        """Return the ``documents`` that pass every filter in ``filter_names``."""
        return reduce(
            lambda df, name: df.join(self.failing[name], "row_id", "left_anti"),
            filter_names,
            self.documents,
        )

    def transitions(self) -> DataFrame:
        """Return the counts of :meth:`steps` per ``part``, ``prefix`` bitmask and ``next`` filter bit."""
        full_mask = sum(self.bits.values())
        # Avoid equality conditions: Spark would treat them as join keys and shuffle the exploded rows.
        fails_prefix = F.expr("prefix & bit != 0")
        fails_next = F.expr("next & bit != 0")

        def with_next_filter(df: DataFrame) -> DataFrame:
            return _explode_values(df, "next", self.bits.values()).filter(
                "prefix & next = 0"
            )

        # Documents that fail no filter pass every prefix, so only the others are exploded per prefix. The
        # explode runs after the single shuffle, whose partitioning all the joins preserve.
        clean_counts_df = (
            self._join(self.documents, "left_anti")
            .groupBy("part")
            .agg(F.count("*").alias("n_clean"))
        )
        flagged_df = self._join(self.documents.repartition("row_id"), "left_semi")
        passing_df = self._join(
            _explode_values(flagged_df, "prefix", range(full_mask)),
            "left_anti",
            fails_prefix,
        )
        removed_df = self._join(with_next_filter(passing_df), "left_semi", fails_next)
        failures_df = self._join(
            _explode_values(flagged_df, "next", self.bits.values()),
            "left_semi",
            fails_next,
        )
        failures_by_prefix_df = _explode_values(
            failures_df, "prefix", range(full_mask)
        ).filter("prefix & next = 0")
        redundant_df = self._join(failures_by_prefix_df, "left_semi", fails_prefix)

        step_keys = ["part", "prefix", "next"]
        kept_counts_df = passing_df.groupBy(
            "part", F.col("prefix").alias("applied")
        ).agg(F.count("*").alias("kept"))
        removed_counts_df = removed_df.groupBy(step_keys).agg(
            F.count("*"), F.count_if("is_good"), F.count_if("is_toxic")
        )
        return (
            with_next_filter(
                _explode_values(
                    self.documents.select("part").distinct(), "prefix", range(full_mask)
                )
            )
            .withColumn("applied", F.expr("prefix | next"))
            .join(clean_counts_df, "part", "left")
            .join(kept_counts_df, ["part", "applied"], "left")
            .join(
                removed_counts_df.toDF(*step_keys, *_REMOVAL_COUNT_COLUMNS),
                step_keys,
                "left",
            )
            .join(
                redundant_df.groupBy(step_keys).agg(F.count("*").alias("redundant")),
                step_keys,
                "left",
            )
            .fillna(0)
            .select(
                *step_keys,
                (F.col("kept") + F.col("n_clean")).alias("kept"),
                "redundant",
                *_REMOVAL_COUNT_COLUMNS,
            )
        )

    def steps(self, separator: str = "") -> DataFrame:
        """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including rows with zero counts.

        ``filter_order`` is the filter names joined by ``separator``. Document counts are per part:

        - ``kept``: remaining after the step.
        - ``removed``: removed by the step, of which ``good_lost`` were good and ``toxic_lost`` toxic.
        - ``redundant``: failing the step's filter but already removed by an earlier one.
        - ``unique_fails``: failing the step's filter and no other.
        - ``shapley``: removed by the step's ``filter``, summed over all orderings. Divide by the number
          of orderings to get the filter's Shapley value.
        """
        orderings = F.lit(
            [",".join(map(str, order)) for order in permutations(self.bits.values())]
        )
        preceding_bits = F.slice("order", 1, F.col("index"))
        steps_df = (
            self.documents.select("part")
            .distinct()
            .withColumn("order", F.explode(orderings))
            .withColumn("order", F.split("order", ",").cast("array<int>"))
            .select("*", F.posexplode("order").alias("index", "next"))
            .withColumn(
                "prefix",
                F.aggregate(preceding_bits, F.lit(0), lambda acc, bit: acc + bit),
            )
        )
        filter_window = Window.partitionBy("part", "next")
        removed_at_last_step = F.when(
            F.col("index") == len(self.bits) - 1, F.col("removed")
        )
        return steps_df.join(self.transitions(), ["part", "prefix", "next"]).select(
            "part",
            F.array_join(F.transform("order", self._name_of), separator).alias(
                "filter_order"
            ),
            (F.col("index") + 1).alias("step"),
            "kept",
            "removed",
            "redundant",
            F.max(removed_at_last_step).over(filter_window).alias("unique_fails"),
            "good_lost",
            "toxic_lost",
            F.sum("removed").over(filter_window).alias("shapley"),
            self._name_of(F.col("next")).alias("filter"),
        )

    def contributions(self) -> DataFrame:
        """Return one row per ``part`` and ``filter``. Orderings are not enumerated, so this scales to ten filters.

        ``fails`` counts the documents that fail the filter, and ``unique_fails`` those that fail no other.
        ``removed``, ``good_lost`` and ``toxic_lost`` are Shapley values, i.e. means over all orderings.
        """
        n_filters = len(self.bits)
        prefix_size = F.bit_count("prefix")
        n_orderings = (
            F.factorial(prefix_size) * F.factorial(n_filters - 1 - prefix_size)
        ).cast("decimal(18)")
        return self._stored_transitions.groupBy(
            "part", self._name_of(F.col("next")).alias("filter")
        ).agg(
            F.max(F.when(prefix_size == 0, F.col("removed"))).alias("fails"),
            F.max(F.when(prefix_size == n_filters - 1, F.col("removed"))).alias(
                "unique_fails"
            ),
            *(
                (F.sum(n_orderings * F.col(name)) / float(factorial(n_filters))).alias(
                    name
                )
                for name in _REMOVAL_COUNT_COLUMNS
            ),
        )

    def overlaps(self) -> DataFrame:
        """Return pairwise failure counts per ``part``, ``filter`` and ``other`` filter.

        ``fail_both`` counts the documents that fail both, and ``fail_first`` those that fail ``filter``
        but not ``other``. If ``fail_first`` is 0, ``other`` makes ``filter`` redundant.
        """
        return self._stored_transitions.filter(F.bit_count("prefix") == 1).select(
            "part",
            self._name_of(F.col("next")).alias("filter"),
            self._name_of(F.col("prefix")).alias("other"),
            F.col("redundant").alias("fail_both"),
            F.col("removed").alias("fail_first"),
        )

    def cheapest_order(self, costs: Mapping[str, float]) -> list[str]:
        """Return the ordering with the lowest total cost, given each filter's cost per input document.

        Costs are summed over all parts. Ties are broken lexicographically by filter name.
        """
        input_counts_df = self._stored_transitions.groupBy("prefix", "next").agg(
            F.sum(F.col("kept") + F.col("removed"))
        )
        input_counts = {
            prefix: n_docs for prefix, _, n_docs in input_counts_df.collect()
        }
        best_by_mask = {0: (0.0, [])}

        def extend_order(name: str, prefix: int) -> tuple[float, list[str]]:
            cost, order = best_by_mask[prefix]
            return cost + costs[name] * input_counts.get(prefix, 0), [*order, name]

        for mask in range(1, 1 << len(self.bits)):
            best_by_mask[mask] = min(
                extend_order(name, mask ^ bit)
                for name, bit in self.bits.items()
                if mask & bit
            )
        return best_by_mask[sum(self.bits.values())][1]

    @cached_property
    def _stored_transitions(self) -> DataFrame:
        return materialize(self.transitions())

    def _name_of(self, bit: Column) -> Column:
        return F.create_map(
            *(
                F.lit(value)
                for name, filter_bit in self.bits.items()
                for value in (filter_bit, name)
            )
        )[bit]

    def _join(
        self, df: DataFrame, how: str, condition: Column | bool = True
    ) -> DataFrame:
        """Join ``df`` to the failure tables on ``row_id`` and an optional ``condition`` on the filter's ``bit``."""
        failure_dfs = (
            ids_df.selectExpr("row_id AS failed", f"{self.bits[name]} AS bit")
            for name, ids_df in self.failing.items()
        )
        return df.join(
            reduce(DataFrame.union, failure_dfs),
            (F.col("row_id") == F.col("failed")) & condition,
            how,
        )
