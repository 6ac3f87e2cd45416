import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filewharf.llm.components import find_connected_components
from filewharf.llm.jaccard import JaccardJoin, drop_near_duplicates
from filewharf.llm.queries import group_similar_documents
from filewharf.llm.queries_sql import SIMILAR_DOCUMENT_GROUPS
from filewharf.llm.shingles import BAND_MASK, JaccardSimilarity, build_bitmap
from tests.llm.corpus import (
    assert_matches_sql_columns,
    create_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal


def build_shingles(text, n):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words
    )


def get_component_min_ids(ids, edges):
    components = {doc_id: {doc_id} for doc_id in ids}
    for src, dst, *_ in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def find_similar_pairs_brute_force(shingle_sets, percent):
    for a, b in combinations(sorted(shingle_sets), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        n_union = len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        if n_shared and 100 * n_shared >= percent * n_union:
            yield a, b, n_shared, n_union


def generate_near_duplicates(seed, n_texts):
    """Generate clusters of texts through small cumulative edits, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed + n, length).split()
        for n, length in enumerate([3, 9, 30, 62, 66, 130, 260])
    ]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            start = rng.randint(0, len(words))
            words[start : start + rng.randint(0, 2)] = (
                generate_text(rng.random(), rng.randint(0, 2)).upper().split()
            )
        texts.append(words)
    rng.shuffle(texts)
    return [rng.choice(" \n\t").join(words) for words in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 700), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_threshold_share_enough_keys_and_pass_bitmap_filter(
    n_union, percent, split_ratio, seed
):
    hashes = np.random.default_rng(seed).integers(0, 2**64, n_union, np.uint64)
    n_differing = n_union * (100 - percent) // 100
    n_right_only = int(n_differing * split_ratio)
    left = np.sort(hashes[: n_union - n_right_only])
    right = np.sort(hashes[n_differing - n_right_only :])
    similarity = JaccardSimilarity(5, Fraction(percent, 100))
    band = max(len(left), len(right)).bit_length()
    shared_keys = np.intersect1d(*map(similarity.tile_keys, (left, right)))
    assert np.count_nonzero(shared_keys & BAND_MASK == band) > similarity.n_spare(band)
    assert (
        np.bitwise_count(build_bitmap(left, 128) ^ build_bitmap(right, 128)).sum()
        <= n_differing
    )


@pytest.mark.parametrize(
    ("n_words", "percent", "block_docs"), [(4, 85, 4), (2, 70, 1024)]
)
def test_links_and_components_match_brute_force(spark, n_words, percent, block_docs):
    rows = [
        *edge_case_documents(),
        *enumerate(generate_near_duplicates(percent, 260), 100),
    ]
    shingle_sets = {
        doc_id: build_shingles(text, n_words)
        for doc_id, text in rows
        if doc_id is not None
    }
    docs = with_conflicting_columns(create_df(spark, rows)).repartition(3, "doc_id")
    join = JaccardJoin(docs, n_words, percent / 100, block_docs)

    component_ids = get_component_min_ids(
        shingle_sets, find_similar_pairs_brute_force(shingle_sets, percent)
    )
    assert_rows_equal(
        join.components(),
        [
            (n, len(build_shingles(text, n_words)), component_ids.get(n))
            for n, text in rows
        ],
    )
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    assert_rows_equal(
        join.classes().distinct(),
        [
            (doc_id, canonical_ids[shingles])
            for doc_id, shingles in shingle_sets.items()
            if shingles
        ],
    )
    assert_rows_equal(
        join.links(),
        find_similar_pairs_brute_force(
            {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, percent
        ),
    )


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    words = generate_text(0, 24).split()
    passage = generate_text(1, 200)
    at_threshold = [
        (1, " ".join(words)),
        (2, " ".join(words[:20])),
        (3, " ".join(words[5:])),
    ]
    duplicates = [
        (n, passage if n % 3 else f"{passage} {n}") for n in range(100, 6_000)
    ]
    unlinked = [
        (4, None),
        (5, None),
        (6, ""),
        (7, "twice"),
        (7, "twice"),
        (None, passage),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*at_threshold, *duplicates, *unlinked])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "label"),
        [(n, "label") for n in (1, 3, 4, 5, 6, 7, None, 100)],
    )


def test_shared_boilerplate_does_not_skew_candidate_groups(spark):
    boilerplate = generate_text("shared", 100)
    rows = [
        (n, f"{generate_text(n // 2, 200 + n % 2)} {boilerplate}") for n in range(3_000)
    ]
    join = JaccardJoin(create_df(spark, rows))
    assert (
        max(
            row["count"]
            for row in join.candidates().groupBy("band", "leader").count().collect()
        )
        < 30
    )
    assert_rows_equal(join.duplicates(), [(n + 1, n) for n in range(0, 3_000, 2)])


def test_duplicate_id_links_through_any_of_its_texts(spark):
    rows = [
        (1, generate_text(0, 90)),
        (2, generate_text(0, 90)),
        (2, generate_text(1, 90)),
        (3, generate_text(1, 91)),
    ]
    assert_rows_equal(
        JaccardJoin(create_df(spark, rows)).duplicates(), [(2, 1), (3, 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(create_df(spark, [])).components().isEmpty()


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((n, 9_999) for n in range(1_000, 4_000)),
        (500, 500),
    ]
    expected = [
        *((n, 0) for n in range(1, 60)),
        *((n, 1_000) for n in (*range(1_001, 4_000), 9_999)),
    ]
    assert_rows_equal(
        find_connected_components(create_df(spark, edges, "a BIGINT, b BIGINT")),
        expected,
    )


def test_sample_corpus_groups_match_all_pairs_sql(spark, sample_tables):
    assert_matches_sql_columns(
        group_similar_documents(spark, sample_tables),
        SIMILAR_DOCUMENT_GROUPS,
        sample_tables,
    )


def test_duplicate_id_tie_break_is_independent_of_row_order(spark):
    rows = [
        (1, "b text", "x"),
        (1, "a text", "z"),
        (1, "a text", "y"),
        (2, "other", "x"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        docs = create_df(
            spark, ordered_rows, "doc_id BIGINT, text STRING, place STRING"
        ).coalesce(1)
        assert_rows_equal(drop_near_duplicates(docs), rows[2:])
