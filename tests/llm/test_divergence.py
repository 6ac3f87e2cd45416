import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from filewharf.llm.divergence import SourceProfiles
from filewharf.llm.queries import audit_source_divergence
from filewharf.llm.queries_sql import SOURCE_DIVERGENCES
from filewharf.llm.terms import count_terms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_columns,
    create_df,
    get_executed_plan,
    generate_text,
)
from tests.support.compare import assert_rows_equal

DOCUMENTS_SCHEMA = "lang STRING, source STRING, text STRING"


def extract_terms(text):
    return [
        term.encode().lower().decode()
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def compute_dense_shares(term_lists, vocabulary):
    counts = Counter(term for terms in term_lists for term in terms)
    total = sum(counts[term] + 5 for term in vocabulary)
    return counts, {
        term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary
    }


def rank_terms(group_key, scores):
    sorted_scores = sorted(
        scores.items(), key=lambda item: (-item[1], item[0].encode())
    )
    return [(*group_key, *item, rank) for rank, item in enumerate(sorted_scores, 1)]


def compute_reference_divergence(docs, min_docs, top):
    distances, distinctive_terms = [], []
    for lang in {row[0] or "" for row in docs}:
        lang_docs = [
            (source or "", extract_terms(text))
            for doc_lang, source, text in docs
            if (doc_lang or "") == lang
        ]
        doc_freqs = Counter(term for _, terms in lang_docs for term in set(terms))
        vocabulary = [term for term, n in doc_freqs.items() if n >= min_docs]
        _, lang_shares = compute_dense_shares(
            [terms for _, terms in lang_docs], vocabulary
        )
        profiles = {
            source: compute_dense_shares(
                [terms for doc_source, terms in lang_docs if doc_source == source],
                vocabulary,
            )
            for source, _ in lang_docs
        }
        for source, (counts, p) in profiles.items():
            peer_distances = {
                peer: sum(abs(p[t] - q[t]) for t in p)
                for peer, (_, q) in profiles.items()
                if peer != source
            }
            distances += rank_terms((lang, source), peer_distances)
            excess_shares = {
                t: p[t] - lang_shares[t]
                for t in p
                if counts[t] and p[t] > lang_shares[t]
            }
            distinctive_terms += rank_terms((lang, source), excess_shares)[:top]
    return distances, distinctive_terms


@pytest.fixture(scope="module")
def documents():
    """Rows covering skewed, tiny and identical sources, a language with no terms, a single-source language and edge-case texts."""
    rng = random.Random(3)
    words = [
        *generate_text(1, 60).split(),
        "É",
        "é",
        "ÉTÉ",
        "🙂",
        "\uff21",
        "Word",
        "word's",
        "a1b",
    ]
    sources = ["hot"] * 12 + ["", None, "é", "z", *"abcdefgh"]
    docs = [
        (
            rng.choice(["en", "en", "", None]),
            rng.choice(sources),
            " ".join(rng.choices(words, k=n % 23)),
        )
        for n in range(300)
    ]
    docs += [("en", "odd", text) for text in EDGE_CASE_TEXTS] + [
        ("en", "mute", None),
        ("en", "long", "word " * 30_000),
    ]
    docs += [("en", source, " ".join(words[:9])) for source in ("twin1", "twin2")] * 2
    return docs + [("xx", "a", "rare"), ("xx", "b", None), *[("solo", "a", "word")] * 5]


@pytest.mark.parametrize("max_block_postings", [7, 1_000_000])
def test_sparse_accumulation_matches_dense_vectors(
    spark, documents, max_block_postings
):
    conflicting_columns = dict.fromkeys(
        ["term", "n", "n_docs", "share", "block", "peer", "rank", "total"], F.lit(1)
    )
    profiles = SourceProfiles(
        create_df(spark, documents, DOCUMENTS_SCHEMA)
        .repartition(3)
        .withColumns(conflicting_columns),
        min_docs=4,
    )
    distances, distinctive_terms = compute_reference_divergence(
        documents, min_docs=4, top=6
    )
    assert_rows_equal(profiles.distances(max_block_postings), distances)
    assert_rows_equal(profiles.distinctive_terms(6), distinctive_terms)


def test_term_counts_are_independent_of_chunk_size(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 50)} " * 60_000,
        "Two two",
        "@A[Z`a{z",
    ]
    term_freqs, doc_freqs = (
        Counter(term for text in texts for term in container(extract_terms(text)))
        for container in (list, set)
    )
    result = count_terms(create_df(spark, list(enumerate(texts))).coalesce(1))
    assert_rows_equal(
        result, [(term, term_freqs[term], doc_freqs[term]) for term in term_freqs]
    )


def test_shares_stay_exact_beyond_64_bits(spark, monkeypatch):
    n = 3 * 10**13
    counts = [
        ("en", "a", "the", n, 30),
        ("en", "a", "end", 7, 30),
        ("en", "b", "end", n + 1, 30),
    ]
    counts_df = create_df(
        spark,
        counts,
        "lang STRING, source STRING, term STRING, n BIGINT, n_docs BIGINT",
    )
    monkeypatch.setattr("filewharf.llm.divergence.count_terms", lambda *_: counts_df)
    postings = SourceProfiles(create_df(spark, [], DOCUMENTS_SCHEMA)).postings.filter(
        "term = 'the'"
    )
    expected = tuple(
        1 + 10**9 * (n + 5) // (total + 10) for total in (n + 7, 2 * n + 8)
    )
    assert_rows_equal(postings.select("share", "lang_share"), [expected])


def test_empty_input_returns_no_rows(spark):
    profiles = SourceProfiles(create_df(spark, [], DOCUMENTS_SCHEMA))
    assert profiles.distances().isEmpty() and profiles.distinctive_terms().isEmpty()


def test_sample_corpus_matches_reference_sql(spark, sample_tables):
    result = audit_source_divergence(spark, sample_tables)
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(result)
    ) and "Cartesian" not in get_executed_plan(result)
    assert_matches_sql_columns(result, SOURCE_DIVERGENCES, sample_tables)


def test_contrast_gaps_sum_to_distance(spark, documents):
    profiles = SourceProfiles(create_df(spark, documents, DOCUMENTS_SCHEMA), min_docs=4)
    distances, _ = compute_reference_divergence(documents, min_docs=4, top=0)
    for pair in [("hot", ""), ("mute", "long")]:
        expected = [
            (lang, distance)
            for lang, source, peer, distance, _ in distances
            if (source, peer) == pair
        ]
        assert expected
        assert_rows_equal(
            profiles.contrast(*pair).groupBy("lang").agg(F.sum("gap")), expected
        )
    max_gap_row = profiles.contrast("mute", "long").orderBy(F.desc("gap")).first()
    assert (
        max_gap_row.term == "word"
        and max_gap_row.gap == max_gap_row.peer_share - max_gap_row.share
    )
    assert profiles.contrast("hot", "absent").isEmpty()
