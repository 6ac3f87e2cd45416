"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

1. A single pass computes each text's shingle set digest and tile keys (``JaccardSimilarity.tile_keys``).
2. Identical sets form an equivalence class, represented by its smallest id in the later stages.
3. Each text drops its surplus keys, most frequent first, as those come from widely shared passages.
   Texts that still share a key form a candidate group, keyed by size band and leader id. Most texts
   belong to no group, so only their keys are ever shuffled.
4. Each group is split into bounded-size blocks, and a tile is one block or a pair of blocks. Within a
   tile, pairs are pruned by overlap upper bounds from set sizes and then bit counts, and the few
   remaining pairs are intersected.

Words are split on ASCII whitespace, with A-Z lowercased. Shingles are compared by their
64-bit hashes. Candidates are never capped or sampled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from filewharf.llm.components import find_connected_components
from filewharf.llm.shingles import BAND_MASK, JaccardSimilarity, Tile
from filewharf.llm.tables import as_comparable, select_texts, exclude_documents
from filewharf.llm.tasks import Batches, map_partitions, iter_rows
from filewharf.operators.common import (
    broadcast_if_small,
    repartition_across_cores,
    salted_lookup,
)
from filewharf.session import materialize, ship_package

_SKETCH_SCHEMA = """
    doc_id BIGINT, n_shingles BIGINT, digest BINARY, keys ARRAY<STRUCT<key: BIGINT, head: BIGINT, n_texts: INT>>"""
_GROUP_KEY = ["band", "leader"]
_MAX_BAND = 40


class JaccardJoin:
    """Similarity self-join of ``docs``. The constructor eagerly generates the candidates, which all methods reuse.

    A block holds about ``block_docs`` texts, or fewer if they would exceed ``block_shingles``.

    A text with fewer than ``n_words`` words is a single shingle. Null or blank texts have no shingles
    and never match, nor do rows with a null id. The threshold is inclusive. Rows that share an id are
    treated as one document, which can match on any of its texts. Empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        n_words: int = 5,
        threshold: float = 0.8,
        block_docs: int = 1024,
        block_shingles: int = 1 << 21,
    ):
        ship_package(docs.sparkSession)
        self._texts = select_texts(docs)
        self._similarity = similarity = JaccardSimilarity(
            n_words, Fraction(threshold).limit_denominator(1_000_000)
        )
        self._block_size = F.least(
            F.lit(block_docs), F.ceil(block_shingles / F.pow(2, "band"))
        )
        schema = to_arrow_schema(StructType.fromDDL(_SKETCH_SCHEMA))

        def sketch_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            return (
                _sketch_batch(batch, similarity, schema)
                for batch in filter(len, batches)
            )

        self._sketches = materialize(
            self._texts.mapInArrow(sketch_partition, _SKETCH_SCHEMA)
        )
        digests_df = self._sketches.where(
            "n_shingles > 0 AND doc_id IS NOT NULL"
        ).select("doc_id", "digest")
        class_ids_df = digests_df.groupBy("digest").agg(
            F.min("doc_id").alias("class_id")
        )
        self._classes = salted_lookup(
            digests_df, class_ids_df, ["digest"], ["doc_id"], "inner"
        ).select("doc_id", "class_id")
        self._members = self._sized_groups(
            class_ids_df.select(F.col("class_id").alias("doc_id"))
        )

    def classes(self) -> DataFrame:
        """Map each document that has shingles to its ``class_id``, the smallest id with the same shingle set."""
        return self._classes

    def candidates(self) -> DataFrame:
        """Return the documents whose texts are shuffled to tiles, with their group key and ``n_blocks``."""
        return self._members

    def links(self) -> DataFrame:
        """Return all matching pairs of classes: ``left_id`` < ``right_id``, ``n_shared`` and ``n_union``."""
        blocks_df = self._members.withColumns(
            {
                "label": F.col("doc_id"),
                "block": _hash_bucket(F.col("n_blocks")),
                "n_open": F.col("n_blocks"),
            }
        )
        schema = "left_id BIGINT, right_id BIGINT, n_shared BIGINT, n_union BIGINT"
        return self._in_tiles(_assign_tiles(blocks_df), Tile.links, schema).distinct()

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component."""
        duplicates_df = self.duplicates().withColumnRenamed("component_id", "reached")
        joined_df = self._sketches.select("doc_id", "n_shingles").join(
            duplicates_df, "doc_id", "left"
        )
        return joined_df.select(
            "doc_id",
            "n_shingles",
            F.coalesce("reached", "doc_id").alias("component_id"),
        )

    def duplicates(self) -> DataFrame:
        """Return the documents connected to a smaller id, with the smallest such id as ``component_id``.

        Matching pairs are never enumerated. The first pass compares within blocks under two different
        hash partitionings, which connects a large group of near-duplicates in linear time. The second
        pass compares pairs of blocks for whatever remains unconnected.
        """
        n_partitionings = F.least("n_blocks", F.lit(2))
        salted_df = self._members.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), n_partitionings))
        )
        tile = F.struct(
            *_GROUP_KEY, "cut", _hash_bucket(F.col("n_blocks"), "cut").alias("block")
        )
        intra_block_df = salted_df.select(
            tile.alias("tile"),
            "doc_id",
            F.col("doc_id").alias("label"),
            F.lit(0).alias("side"),
        )
        components_df = find_connected_components(
            self._classes.union(self._merged_in(intra_block_df))
        )
        multi_block_df = self._members.where("n_blocks > 1")
        if not multi_block_df.isEmpty():
            components_df = find_connected_components(
                components_df.union(
                    self._merged_in(
                        _assign_tiles(self._set_apart(multi_block_df, components_df))
                    )
                )
            )
        return components_df.toDF("doc_id", "component_id")

    def _shared_postings(self) -> DataFrame:
        """Return postings for keys shared by multiple texts, with ``band``, ``frequency`` and ``leader`` (smallest id)."""
        postings_df = self._sketches.select("doc_id", F.inline("keys"))
        # Counts are pre-aggregated into one posting per key and batch, so hot keys do not skew the window.
        key_window = Window.partitionBy("key")
        key_stats_df = postings_df.where("n_texts > 0").select(
            "key",
            F.col("doc_id").alias("head"),
            F.min("doc_id").over(key_window).alias("leader"),
            F.sum("n_texts").over(key_window).alias("frequency"),
        )
        heads_df = materialize(key_stats_df.where("frequency > 1"))
        non_heads_df = (
            postings_df.where("n_texts = 0")
            .join(heads_df, ["key", "head"])
            .drop("head", "n_texts")
        )
        shared_df = non_heads_df.unionByName(
            heads_df.withColumnRenamed("head", "doc_id")
        )
        return shared_df.withColumn("band", F.col("key").bitwiseAND(BAND_MASK))

    def _sized_groups(self, representatives_df: DataFrame) -> DataFrame:
        """Return the members of all candidate groups of size two or more, with each group's ``n_blocks``."""
        postings_df = self._shared_postings().join(
            representatives_df, "doc_id", "left_semi"
        )
        # All texts rank keys in the same global order, so both sides of a match retain their rarest shared key.
        rank = F.row_number().over(
            Window.partitionBy("doc_id", "band").orderBy(F.desc("frequency"), "key")
        )
        n_spare = F.lit([self._similarity.n_spare(band) for band in range(_MAX_BAND)])[
            F.col("band")
        ]
        retained_df = postings_df.withColumn("rank", rank).where(
            F.col("rank") > n_spare
        )
        retained_df = materialize(retained_df.select(*_GROUP_KEY, "doc_id").distinct())

        # Near-duplicates share many keys, producing groups with almost the same members. Merging each group
        # into that of its leader's own leader compares them once instead of once per group.
        parents_df = (
            retained_df.groupBy("band", "doc_id")
            .agg(F.min("leader"))
            .toDF(*_GROUP_KEY, "above")
        )
        merged_df = salted_lookup(retained_df, parents_df, _GROUP_KEY, ["doc_id"])
        members_df = materialize(
            merged_df.select(
                "band", F.coalesce("above", "leader").alias("leader"), "doc_id"
            ).distinct()
        )
        sizes_df = members_df.groupBy(*_GROUP_KEY).count().where("count > 1")
        sizes_df = sizes_df.select(
            *_GROUP_KEY, F.ceil(F.col("count") / self._block_size).alias("n_blocks")
        )
        return materialize(
            salted_lookup(members_df, sizes_df, _GROUP_KEY, ["doc_id"], "inner")
        )

    def _set_apart(self, members_df: DataFrame, components_df: DataFrame) -> DataFrame:
        """Reassign blocks, placing each group's largest component after the ``n_open`` blocks of other members."""
        labeled_df = members_df.join(
            components_df.toDF("doc_id", "label"), "doc_id", "left"
        )
        labeled_df = materialize(
            labeled_df.select(
                *_GROUP_KEY, "doc_id", F.coalesce("label", "doc_id").alias("label")
            )
        )
        group_stats = (
            labeled_df.groupBy(*_GROUP_KEY, "label").count().groupBy(*_GROUP_KEY)
        )
        group_stats = group_stats.agg(
            F.max(F.struct("count", "label"))["label"].alias("largest"),
            F.ceil(F.max("count") / self._block_size).alias("n_settled"),
            F.ceil((F.sum("count") - F.max("count")) / self._block_size).alias(
                "n_open"
            ),
        )
        block = F.when(
            F.col("label") == F.col("largest"),
            F.col("n_open") + _hash_bucket(F.col("n_settled")),
        )
        return salted_lookup(
            labeled_df, group_stats.where("n_open > 0"), _GROUP_KEY, ["doc_id"], "inner"
        ).withColumns(
            {
                "block": block.otherwise(_hash_bucket(F.col("n_open"))),
                "n_blocks": F.col("n_open") + F.col("n_settled"),
            }
        )

    def _merged_in(self, assignments_df: DataFrame) -> DataFrame:
        return self._in_tiles(
            assignments_df, Tile.merged_labels, "label BIGINT, smaller BIGINT"
        )

    def _in_tiles(
        self,
        assignments_df: DataFrame,
        compare: Callable[[Tile], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        """Join the texts to ``assignments_df`` (tile, doc_id, label, side) and apply ``compare`` to each tile."""
        similarity = self._similarity

        def compare_tiles(batches: Batches) -> Iterator[tuple]:
            for _, rows in groupby(iter_rows(batches), lambda row: row[0]):
                yield from compare(Tile((row[1:] for row in rows), similarity))

        joined_df = self._texts.join(
            broadcast_if_small(assignments_df, 1_000_000), "doc_id"
        )
        tiles_df = repartition_across_cores(
            joined_df.select("tile", "doc_id", "label", "side", "text"), "tile"
        ).sortWithinPartitions("tile")
        return map_partitions(tiles_df, compare_tiles, schema)


def _hash_bucket(n_buckets: Column, *salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", *salt_cols), n_buckets)


def _assign_tiles(blocks_df: DataFrame) -> DataFrame:
    """Assign documents to tiles, pairing each of a group's first ``n_open`` blocks with all of its blocks."""
    n_partners = F.when(F.col("block") < F.col("n_open"), F.col("n_blocks")).otherwise(
        F.col("n_open")
    )
    block_pairs_df = blocks_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile = F.struct(
        *_GROUP_KEY,
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    )
    side = F.signum(F.col("block") - F.col("partner")).cast("int")
    return block_pairs_df.select(
        tile.alias("tile"), "doc_id", "label", side.alias("side")
    )


def _sketch_batch(
    batch: pa.RecordBatch, similarity: JaccardSimilarity, schema: pa.Schema
) -> pa.RecordBatch:
    """Compute each text's shingle count, digest and tile keys, pre-aggregating key counts within the batch.

    For each key, the posting with the smallest id holds the count in ``n_texts``. The other postings
    have ``n_texts`` 0 and reference that id in ``head``.
    """
    batch = batch.sort_by("doc_id")
    sizes = []
    digests = []
    keys_per_text = []
    for doc_id, text in iter_rows([batch]):
        shingles = similarity.shingle_set(text)
        sizes.append(len(shingles))
        digests.append(xxh3_128_digest(shingles))
        keys_per_text.append(
            similarity.tile_keys(shingles[:0] if doc_id is None else shingles)
        )

    keys = np.concatenate(keys_per_text)
    n_keys = list(map(len, keys_per_text))
    _, first_indices, inverse, counts = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    is_first = first_indices[inverse] == np.arange(len(keys))
    row_indices = np.repeat(np.arange(len(batch)), n_keys)
    heads = batch["doc_id"].take(
        pa.array(row_indices[first_indices[inverse]], mask=is_first)
    )
    n_texts = pa.array(counts[inverse] * is_first, pa.int32())
    postings = pa.StructArray.from_arrays(
        [pa.array(keys), heads, n_texts], ["key", "head", "n_texts"]
    )
    postings_per_text = pa.ListArray.from_arrays(np.cumsum([0, *n_keys]), postings)
    return pa.record_batch(
        [batch["doc_id"], sizes, digests, postings_per_text], schema=schema
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each connected component and preserving all columns.

    Unmatched documents and rows with a null id are kept. Among rows that share an id, only the first
    is kept, ordered by text (nulls first) and then by all columns in schema order.
    """
    deduplicated_df = exclude_documents(
        docs, JaccardJoin(docs, n_words, threshold).duplicates()
    )
    duplicate_ids_df = (
        docs.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return deduplicated_df
    conflicts_df = deduplicated_df.join(
        broadcast_if_small(duplicate_ids_df), "doc_id", "left_semi"
    )
    conflicts_df = conflicts_df.select("doc_id", "text", F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("text", as_comparable(conflicts_df, "row"))
    )
    return exclude_documents(deduplicated_df, duplicate_ids_df).unionByName(
        conflicts_df.withColumn("place", row_number).where("place = 1").select("row.*")
    )
