import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filewharf.llm.packing import (
    DocumentChunk,
    solve_subset_sum,
    fill_sequences,
    pack_sequences,
)
from filewharf.llm.queries import pack_documents
from filewharf.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    create_df,
    edge_case_documents,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support.tables import read_rows

TOKENIZER_FILE = "word_bpe_49k.json"


def encode_texts(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def get_packed_lengths(lengths, capacity, max_padding):
    documents = (
        DocumentChunk(n, length, 0, np.zeros(length))
        for n, length in enumerate(lengths)
    )
    sequences = fill_sequences(documents, capacity, max_padding, pool_tokens=500)
    return [sorted(len(chunk.ids) for chunk in chunks) for chunks in sequences]


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_is_optimal(length_counts, capacity):
    totals = (
        sum(map(int.__mul__, length_counts, counts))
        for counts in product(*(range(n + 1) for n in length_counts.values()))
    )
    selected = solve_subset_sum(length_counts.items(), capacity)
    assert selected <= Counter(length_counts)
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )


def test_finds_exact_fit_that_greedy_packing_misses():
    assert get_packed_lengths([50, 40, 30, 20, 35, 25], 100, 100) == [
        [20, 30, 50],
        [25, 35, 40],
    ]


def test_splits_documents_to_avoid_padding():
    assert [sum(lengths) for lengths in get_packed_lengths([51] * 100, 100, 0)] == [
        100
    ] * 51


def test_packs_each_token_of_edge_case_documents_exactly_once(spark):
    rows = edge_case_documents()
    docs_df = with_conflicting_columns(create_df(spark, rows)).repartition(2)
    actual = Counter()
    for sequence in pack_sequences(
        docs_df, tokenizer_path(TOKENIZER_FILE), end_id=2, capacity=500, pad_id=7
    ).collect():
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for chunk in sequence.pieces:
            assert chunk.offset == offset
            chunk_ids = ids[offset : offset + chunk.length]
            actual.update(
                (chunk.doc_id, *indexed_token)
                for indexed_token in enumerate(chunk_ids, chunk.start)
            )
            offset += chunk.length
        assert offset == sequence.n_tokens and set(ids[offset:]) <= {7}
        assert len(ids) == (offset if offset.bit_count() == 1 else 500)
    expected = zip(
        (doc_id for doc_id, _ in rows), encode_texts(text for _, text in rows)
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, ids in expected
        for indexed_token in enumerate(ids)
    )


def test_sequence_ids_stay_unique_when_one_task_packs_several_partitions(spark):
    docs_df = spark.range(0, 3, 1, 3).selectExpr("id AS doc_id", "'word' AS text")
    sequences = (
        pack_sequences(docs_df, tokenizer_path(TOKENIZER_FILE), end_id=2)
        .coalesce(1)
        .collect()
    )
    assert len({sequence.sequence_id for sequence in sequences}) == 3


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(
        create_df(spark, []), tokenizer_path(TOKENIZER_FILE), end_id=2
    ).isEmpty()


def test_packs_corpus_densely_without_shuffle(spark, sample_tables):
    docs = read_rows(sample_tables, "documents")
    token_ids_by_doc = dict(
        zip((doc["doc_id"] for doc in docs), encode_texts(doc["text"] for doc in docs))
    )
    chunks_df = pack_documents(spark, sample_tables)
    assert "Exchange" not in get_executed_plan(chunks_df)
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks_df.collect()):
        token_ids = token_ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.start : chunk.start + chunk.length], "<u4")
        )
        doc_offsets[chunk.doc_id] += chunk.length
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) <= 4096
        and len(sequence_lengths) <= sum(sequence_lengths.values()) / 4096 + 2
    )
