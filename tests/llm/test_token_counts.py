import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from filewharf.llm.queries import count_document_tokens
from filewharf.llm.token_counts import (
    WordPieceMatcher,
    count_word_pieces,
    read_word_pieces,
)
from filewharf.llm.tokenizing import tokenizer_path
from tests.llm.corpus import create_df, edge_case_documents, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def pieces():
    return read_word_pieces(tokenizer_path("piece_bpe_32k.model"))


def build_reference_tokenizer(pieces):
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(
        models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**9)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def compute_reference_counts(pieces, rows):
    encodings = build_reference_tokenizer(pieces).encode_batch(
        [text or "" for _, text in rows]
    )
    return [
        (row[0], len(set(e.word_ids)), len(e.ids), e.ids.count(0))
        for row, e in zip(rows, encodings)
    ]


def count_greedy_tokens(pieces, word):
    n_pieces, prefix = 0, ""
    while word:
        length = next(
            (n for n in range(len(word), 0, -1) if prefix + word[:n] in pieces), None
        )
        if length is None:
            return None
        n_pieces, prefix, word = n_pieces + 1, "##", word[length:]
    return n_pieces


@settings(max_examples=400, deadline=None)
@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,4}", fullmatch=True), max_size=14),
    st.text("ab", min_size=1, max_size=12),
)
def test_matcher_count_equals_greedy_longest_match(vocabulary, word):
    assert WordPieceMatcher(vocabulary).count(word) == count_greedy_tokens(
        vocabulary, word
    )


def test_long_word_with_partial_matches_takes_linear_time():
    assert (
        WordPieceMatcher(["a", "##a", "##" + "a" * 5_000 + "b"]).count("a" * 500_000)
        == 500_000
    )


def test_edge_case_counts_match_reference_tokenizer(spark, pieces):
    # Split very long words because the reference tokenizer takes cubic time in word length.
    rows = [
        (doc_id, text and text.replace("x" * 200, "x" * 200 + " "))
        for doc_id, text in edge_case_documents()
    ]
    assert_rows_equal(
        count_word_pieces(with_conflicting_columns(create_df(spark, rows)), pieces),
        compute_reference_counts(pieces, rows),
    )


def test_corpus_counts_match_reference_tokenizer(spark, sample_tables, pieces):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_rows(sample_tables, "documents")
    ]
    assert_rows_equal(
        count_document_tokens(spark, sample_tables),
        compute_reference_counts(pieces, rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert count_word_pieces(create_df(spark, []), ["a"]).isEmpty()


def test_reads_txt_and_json_vocabularies_and_rejects_byte_level_bpe(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n")
    build_reference_tokenizer(["un", "##able"]).save(f"{tmp_path}/tokenizer.json")
    assert read_word_pieces(f"{tmp_path}/vocab.txt") == ["un", "##able"]
    assert read_word_pieces(f"{tmp_path}/tokenizer.json") == ["[UNK]", "un", "##able"]
    with pytest.raises(ValueError):
        read_word_pieces(tokenizer_path("byte_bpe_50k.json"))
