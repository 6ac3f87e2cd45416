"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Token windows from the verbatim and template variants of each text (see ``templates``) are hash-joined
with the benchmark's windows. Matches at the same offset form a passage, which counts only if its slot
bindings are consistent.

A window shared by many items, such as instruction boilerplate, does not identify any one of them.
It joins to a single row for its whole group, and only extends passages anchored by an item-specific
window. Everything runs as native Spark expressions: documents are scanned once, and a Bloom filter
drops non-benchmark windows during that scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filewharf.llm import templates
from filewharf.llm.key_filter import MAX_FILTER_BYTES, apply_bloom_filter
from filewharf.llm.tables import select_texts, exclude_documents
from filewharf.llm.templates import (
    NAME,
    NUMBER,
    PRONOUN,
    UNIT,
    WORD,
    slice_window,
    tokenize_variants,
    normalize_slot_value,
)
from filewharf.operators.common import salted_lookup
from filewharf.session import materialize

# Short phrases are common in ordinary prose, so an item needs a minimum word count to match within a
# sentence, and a lower one to match as whole sentences. Shorter items must match the entire document.
MIN_WORDS_WITHIN_SENTENCE = 6
MIN_WORDS_AS_SENTENCE = 4

_ITEM_VARIANT_KEY = ["item", "is_template"]
_DOCUMENT_KEY = ["doc_id", "text_hash"]


class ContaminationScan:
    """Finds windows of ``benchmark`` (item_id, text) in ``docs``, ignoring case, punctuation and whitespace.

    Items with identical words are deduplicated to the smallest id. Items that differ only in slot values
    share a template, and a copy with new values is reported under the smallest id among them. A window
    is considered shared if it occurs in more than ``max_sharing`` distinct items or templates.

    Null and empty texts never match, and long texts are not truncated. Rows with the same ``doc_id``,
    including null, count as one document. Extra columns are ignored regardless of name, and empty input
    returns an empty result.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        window_size: int = 8,
        max_sharing: int = 2,
        filter_bytes: int = MAX_FILTER_BYTES,
    ):
        if window_size < MIN_WORDS_WITHIN_SENTENCE:
            raise ValueError(
                f"A window must have at least {MIN_WORDS_WITHIN_SENTENCE} words, not {window_size}"
            )
        self.window = window_size
        item_windows = materialize(_build_item_windows(benchmark, window_size))
        sharing_aggs = F.count_distinct("form").alias("n_sharing"), F.min(
            "item_id"
        ).alias("first_item_id")
        self.keys = materialize(
            item_windows.groupBy("key", "length").agg(*sharing_aggs)
        )
        self.keys = self.keys.withColumn("is_shared", F.col("n_sharing") > max_sharing)

        # An item with only shared windows is detectable only as a full copy, so its rarest window can be the anchor.
        rarity_rank = F.row_number().over(
            Window.partitionBy(_ITEM_VARIANT_KEY).orderBy("n_sharing", "item_at")
        )
        index = salted_lookup(
            item_windows, self.keys, ["key", "length"], ["item", "item_at"], "inner"
        )
        self.index = materialize(
            index.withColumn("is_anchor", ~F.col("is_shared") | (rarity_rank == 1))
        )

        lengths = [
            length for (length,) in self.keys.select("length").distinct().collect()
        ]
        hits = apply_bloom_filter(
            _build_document_windows(docs, lengths or [window_size]),
            self.keys,
            filter_bytes,
        )
        tokens = F.when(F.col("is_template"), slice_window("tokens"))
        self.hits = materialize(
            hits.select(*_DOCUMENT_KEY, "at", "key", tokens.alias("tokens"))
        )

    def leaks(self, min_words: int = 13) -> DataFrame:
        """Return one row per document and benchmark item leaked into it.

        An item has leaked if consistent passages match at least ``min_words`` of its words or cover it fully.
        The match must also include a window's length of item-specific words (those outside every shared
        window), or all of them if there are fewer; an item with none must be fully covered. The result has
        ``doc_id``, ``item_id``, the matched word count ``n_matched``, the matched fraction ``coverage``, and
        ``reparameterised``, which is true if some words match only through the template.

        A passage is consistent if each name or unit repeated in the item is also repeated in the document,
        and distinct names stay distinct. Numbers are often equal by chance, so an inconsistent number only
        excludes its own slot from the count. A passage with changed values must also match at least half a
        window minus one of the item's literal words, which rules out bare tables of numbers or lists of names.
        """
        word = F.col("word")
        matches = (
            self._passages()
            .select("doc_id", *_ITEM_VARIANT_KEY, F.inline("words"))
            .groupBy("doc_id", "item")
            .agg(
                F.collect_set(word).alias("covered"),
                F.collect_set(F.when(~F.col("is_template"), word)).alias("verbatim"),
                F.size(F.collect_set(F.when(~F.col("conflicts"), word)))
                .cast("bigint")
                .alias("n_matched"),
            )
        )

        def is_full_match(matched_col: str) -> Column:
            return F.size(matched_col) == F.col("n_words")

        def is_item_specific(matched_col: str, specific_col: str) -> Column:
            has_min_overlap = F.size(
                F.array_intersect(matched_col, specific_col)
            ) >= F.least(F.size(specific_col), F.lit(self.window))
            return F.when(F.size(specific_col) > 0, has_min_overlap).otherwise(
                is_full_match(matched_col)
            )

        return (
            salted_lookup(
                materialize(matches), self._items(), ["item"], ["doc_id"], "inner"
            )
            .filter((F.col("n_matched") >= min_words) | is_full_match("covered"))
            .filter(
                is_item_specific("verbatim", "own_verbatim")
                | is_item_specific("covered", "own")
            )
            .select(
                "doc_id",
                "item_id",
                "n_matched",
                (F.col("n_matched") / F.col("n_words")).alias("coverage"),
                (F.size("verbatim") < F.size("covered")).alias("reparameterised"),
            )
        )

    def shared_passages(self) -> DataFrame:
        """Return one row per document and group of shared windows it contains, such as instruction boilerplate.

        A group is identified by the smallest ``item_id`` and the count ``n_items`` of the items sharing it.
        ``n_windows`` counts its distinct windows in the document across both variants. These are not leaks.
        """
        shared_hits = salted_lookup(
            self.hits,
            self.keys.filter("is_shared"),
            ["key"],
            [*_DOCUMENT_KEY, "at"],
            "inner",
        )
        grouped = shared_hits.groupBy(
            "doc_id",
            F.col("first_item_id").alias("item_id"),
            F.col("n_sharing").alias("n_items"),
        )
        return grouped.agg(F.count_distinct("key").alias("n_windows"))

    def _items(self) -> DataFrame:
        """Return each item's word positions outside shared windows, for the verbatim variant and for both variants."""

        def item_specific_words(is_shared: Column) -> Column:
            shared_words = F.flatten(F.collect_list(F.when(is_shared, F.col("words"))))
            return F.array_except(
                F.sequence(F.lit(0), F.col("n_words") - 1), shared_words
            )

        return self.index.groupBy("item", "item_id", "n_words").agg(
            item_specific_words(F.expr("is_shared AND NOT is_template")).alias(
                "own_verbatim"
            ),
            item_specific_words(F.col("is_shared")).alias("own"),
        )

    def _passages(self) -> DataFrame:
        """Return the consistent passages with the item ``words`` they cover, each with a ``conflicts`` flag."""
        index = self.index.filter("is_indexed")
        passage_key = [*_DOCUMENT_KEY, *_ITEM_VARIANT_KEY, "offset"]
        columns = [*passage_key, "length", "words", "literals", "item_slots", "tokens"]
        anchors = salted_lookup(
            self.hits,
            index.filter("is_anchor"),
            ["key"],
            [*_DOCUMENT_KEY, "at"],
            "inner",
        )
        anchors = materialize(
            anchors.withColumn("offset", F.col("at") - F.col("item_at")).select(columns)
        )

        anchored_passages = anchors.select(passage_key).distinct()
        candidates = salted_lookup(
            anchored_passages,
            index.filter("NOT is_anchor"),
            _ITEM_VARIANT_KEY,
            _DOCUMENT_KEY,
            "inner",
        )
        candidates = candidates.withColumn("at", F.col("offset") + F.col("item_at"))
        # Join on a struct so that null ids compare equal.
        join_key = F.struct(*_DOCUMENT_KEY, "at", "key").alias("place")
        extensions = (
            candidates.select("*", join_key)
            .join(self.hits.select(join_key, "tokens"), "place")
            .select(columns)
        )

        def collect_union(arrays: Column | str) -> Column:
            """Aggregate arrays into their sorted union. Size is bounded: a passage has at most one window per item word."""
            return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

        passages = (
            anchors.union(extensions)
            .withColumn("bindings", _slot_bindings())
            .groupBy(*passage_key, "length")
            .agg(
                *(
                    collect_union(name).alias(name)
                    for name in ("words", "literals", "bindings")
                )
            )
            .filter(
                (2 * (F.size("literals") + 1) >= F.col("length"))
                & _has_consistent_bindings(F.col("bindings"))
            )
            .withColumn("lost", _conflicting_numbers(F.col("bindings")))
        )

        def flag_conflict(word: Column) -> Column:
            return F.struct(
                word.alias("word"), F.array_contains("lost", word).alias("conflicts")
            )

        return passages.withColumn("words", F.transform("words", flag_conflict))


def _build_item_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return every window of every item, with the positions of its ``words`` and of the ``literals`` among them."""
    texts = (
        benchmark.filter("text IS NOT NULL")
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    verbatim = tokenize_variants(texts.withColumn("original", F.col("text"))).filter(
        "NOT is_template"
    )
    items = verbatim.groupBy(
        F.xxhash64("slots").alias("item"), F.size("slots").alias("n_words")
    )
    items = items.agg(
        F.min("item_id").alias("item_id"), F.min("original").alias("text")
    )

    # A slot may span several words. ``firsts`` holds each token's first word index, followed by the total word count.
    word_ordinals = F.flatten(
        F.transform(
            "tokens",
            lambda token: F.sequence(F.lit(1), F.regexp_count(token, F.lit(WORD))),
        )
    )
    word_offsets = F.array_compact(
        F.transform(
            F.array_append(word_ordinals, 1), lambda ordinal, i: F.when(ordinal == 1, i)
        )
    )
    values = F.zip_with(
        "slots",
        "tokens",
        lambda slot, token: F.when(
            slot.between(NUMBER, UNIT), normalize_slot_value(token)
        ),
    )
    variants = (
        tokenize_variants(items)
        .drop("edges")
        .withColumns(
            {"firsts": word_offsets, "values": values, "form": F.xxhash64("slots")}
        )
    )
    variants = (
        materialize(variants)
        .filter("n_words > 0")
        .withColumn("length", F.least(F.size("slots"), F.lit(window_size)))
    )

    # Deduplicate items with the same template and pattern of repeated names and units: index only the first.
    equality_pattern = F.zip_with(
        "slots",
        "values",
        lambda slot, v: F.when(slot != NUMBER, F.array_position("values", v)),
    )
    template_spec = Window.partitionBy(
        "is_template", "form", F.xxhash64(equality_pattern)
    )
    is_first = (
        F.row_number().over(template_spec.orderBy(F.asc_nulls_last("item_id"), "item"))
        == 1
    )
    # A short template with few literal words would match ordinary sentences.
    is_too_generic = (F.col("length") < MIN_WORDS_WITHIN_SENTENCE) & (
        F.size(F.filter("slots", _is_literal)) < 3
    )
    variants = variants.withColumn(
        "is_indexed", is_first & ~(F.col("is_template") & is_too_generic)
    )

    def build_item_slot(position: Column, i: Column) -> Column:
        fields = {
            "kind": position["slots"],
            "item_value": position["values"],
            "word": position["firsts"],
            "n": i,
        }
        is_boundary = (F.col("at") + i).isin(0, F.col("last"))
        return F.struct(
            *(value.alias(name) for name, value in fields.items()),
            is_boundary.alias("is_outer"),
        )

    windows = templates.explode_windows(
        variants, templates.all_window_starts()
    ).withColumns(
        {
            "positions": F.arrays_zip(
                *(
                    slice_window(name).alias(name)
                    for name in ("slots", "values", "firsts")
                )
            ),
            "words": F.expr("sequence(firsts[at], firsts[at + length] - 1)"),
            "last": F.size("slots") - 1,
        }
    )
    windows = materialize(windows.drop("tokens", "slots", "values", "firsts"))
    return windows.select(
        *(
            *_ITEM_VARIANT_KEY,
            "item_id",
            "n_words",
            "form",
            "is_indexed",
            "key",
            "length",
            "words",
        ),
        F.col("at").alias("item_at"),
        F.filter("positions", lambda position: _is_literal(position["slots"]))[
            "firsts"
        ].alias("literals"),
        F.filter(
            F.transform("positions", build_item_slot),
            lambda slot: slot["item_value"].isNotNull(),
        ).alias("item_slots"),
    )


def _build_document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Return document windows for each of ``lengths``, at every position where an item of that length may match."""
    length = F.col("length")
    starts = F.when(length >= MIN_WORDS_WITHIN_SENTENCE, templates.all_window_starts())
    if any(MIN_WORDS_AS_SENTENCE <= n < MIN_WORDS_WITHIN_SENTENCE for n in lengths):
        sentence_starts = F.array_intersect(
            "edges", F.transform("edges", lambda boundary: boundary - length)
        )
        starts = starts.when(length >= MIN_WORDS_AS_SENTENCE, sentence_starts)
    variants = tokenize_variants(
        select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    )
    variants = variants.withColumn("length", F.explode(F.lit(lengths)))
    return templates.explode_windows(
        variants, starts.when(length == F.size("slots"), F.lit([0]))
    )


def _is_literal(slot: Column) -> Column:
    return ~slot.between(NUMBER, PRONOUN)


def _slot_bindings() -> Column:
    """Return the document's value for each slot of a matched window."""

    def bind_slot(slot: Column) -> Column:
        value = normalize_slot_value(F.col("tokens")[slot["n"]])
        # If the item starts or ends with a name, adjacent document words may have been merged into that token.
        is_ambiguous = slot["is_outer"] & (slot["kind"] == NAME) & value.rlike("[ -]")
        return F.when(
            ~is_ambiguous, slot.dropFields("n", "is_outer").withField("value", value)
        )

    return F.array_compact(F.transform("item_slots", bind_slot))


def _has_consistent_bindings(bindings: Column) -> Column:
    """Check that each item name and unit maps to one document value, and that distinct names stay distinct."""

    def n_distinct(kinds: list[int], *fields: str) -> Column:
        filtered = F.filter(bindings, lambda binding: binding["kind"].isin(kinds))
        return F.size(
            F.array_distinct(
                F.transform(
                    filtered, lambda binding: F.xxhash64(*(binding[f] for f in fields))
                )
            )
        )

    is_single_valued = n_distinct([NAME, UNIT], "item_value") == n_distinct(
        [NAME, UNIT], "item_value", "value"
    )
    return is_single_valued & (
        n_distinct([NAME], "item_value") == n_distinct([NAME], "value")
    )


def _conflicting_numbers(sorted_bindings: Column) -> Column:
    """Return the word positions where an item number maps to a different value than at its previous occurrence."""

    def conflict_position(binding: Column, i: Column) -> Column:
        previous = F.get(sorted_bindings, i - 1)
        differs = (binding["item_value"] == previous["item_value"]) & (
            binding["value"] != previous["value"]
        )
        return F.when((binding["kind"] == NUMBER) & differs, binding["word"])

    return F.array_compact(F.transform(sorted_bindings, conflict_position))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 8, min_words: int = 13
) -> DataFrame:
    """Run a :class:`ContaminationScan` and return one row per document and leaked ``benchmark`` item."""
    return ContaminationScan(docs, benchmark, window_size).leaks(min_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Remove the rows of ``docs`` whose id is reported by ``find_leaks``, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark))
