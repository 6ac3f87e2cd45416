"""Count terms across documents, using map-side aggregation so that only counts are shuffled.

A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filewharf.llm.tasks import Batches
from filewharf.session import ship_package

_TERM_COUNTS_SCHEMA = "term STRING, n BIGINT, n_docs BIGINT"
_CHUNK_BYTES = 4 << 20
# Byte translation table applied before splitting on whitespace: lowercases A-Z and maps ASCII non-letters to spaces.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


def count_terms(docs: DataFrame, *group_cols: str) -> DataFrame:
    """Return the term frequency ``n`` and document frequency ``n_docs`` of each ``term``, grouped by ``group_cols``.

    A null ``text`` has no terms. Null grouping keys are treated like any other value.
    """
    ship_package(docs.sparkSession)
    texts = docs.filter(F.col("text").isNotNull()).select(*group_cols, "text")
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(_TERM_COUNTS_SCHEMA)]
    )
    partial_counts = texts.mapInArrow(
        lambda batches: map(_count_chunk_terms, _split_batches(batches)), schema
    )
    return partial_counts.groupBy(*group_cols, "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")
    )


def _split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]), dtype=np.int64) // _CHUNK_BYTES
        )
        _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, sizes)


def _split(texts: pa.Array) -> pa.Array:
    """Split each text into terms. A leading or trailing separator produces an empty term."""
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    case_folded = pa.py_buffer(data.to_pybytes().translate(_CASE_FOLD_TABLE))
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), [None, offsets, case_folded])
    )


def _count_chunk_terms(chunk: pa.RecordBatch) -> pa.RecordBatch:
    keys = chunk.drop_columns(["text"])
    term_lists = _split(chunk["text"])
    terms = term_lists.flatten().dictionary_encode()
    n_terms = len(terms.dictionary)
    pair_ids = (
        pc.list_parent_indices(term_lists).to_numpy() * n_terms
        + terms.indices.to_numpy()
    )
    pair_ids, per_row_counts = np.unique(pair_ids, return_counts=True)

    # Identify each group by the index of the first row with its key.
    group_ids = np.zeros(len(chunk), np.int64)
    first_row_by_key = {}
    for row_index, key in enumerate(
        zip(*(column.to_pylist() for column in keys.columns))
    ):
        group_ids[row_index] = first_row_by_key.setdefault(key, row_index)
    row_indices, term_ids = np.divmod(pair_ids, n_terms)
    pair_ids, inverse_indices, n_docs = np.unique(
        group_ids[row_indices] * n_terms + term_ids,
        return_inverse=True,
        return_counts=True,
    )
    n_occurrences = np.bincount(inverse_indices, per_row_counts).astype(np.int64)

    row_indices, term_ids = np.divmod(pair_ids, n_terms)
    key_columns = {name: keys[name].take(row_indices) for name in keys.column_names}
    counts = pa.record_batch(
        {
            **key_columns,
            "term": terms.dictionary.take(term_ids),
            "n": n_occurrences,
            "n_docs": n_docs,
        }
    )
    return counts.filter(pc.not_equal(counts["term"], ""))
