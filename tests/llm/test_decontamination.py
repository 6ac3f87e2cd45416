import random
import re

import pytest
from pyspark.sql import functions as F

from filewharf.llm.decontamination import (
    ContaminationScan,
    drop_contaminated,
    find_leaks,
)
from filewharf.llm.key_filter import apply_bloom_filter
from filewharf.llm.queries import find_benchmark_leaks
from filewharf.llm.tables import SCHEMAS
from tests.llm.corpus import (
    assert_native,
    create_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.template_matcher import (
    PERSON_NAMES,
    fill,
    generate_template,
    find_leaks_brute_force,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import read_rows

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{} walks {} {} to the market and {} walks {} {} more. How far does {} walk to get there?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Mara", 12, "miles", "Jon", 3, "miles", "Jon")
SHORT_BENCHMARK_ITEM = "Which river runs along the große road"


def leaks(spark, texts, items):
    docs = with_conflicting_columns(create_df(spark, list(enumerate(texts))))
    return find_leaks(
        docs, with_conflicting_columns(create_df(spark, items, SCHEMAS["benchmark"]))
    )


def test_detects_slot_substitutions_only_when_consistent(spark):
    two_variants = [
        QUESTION_TEMPLATE.format("Li", 4, "km", "Bo", 4, "km", "Bo"),
        QUESTION_TEMPLATE.format("Al", 1, "mm", "Li", 2, "mm", "Li"),
    ]
    contaminated = [
        (f"{generate_text(0, 40)} {BENCHMARK_ITEM} {generate_text(1, 40)}", False),
        (BENCHMARK_ITEM.upper().replace(" ", "\n  ").replace(".", " ; "), False),
        (BENCHMARK_ITEM.title(), False),
        (BENCHMARK_ITEM.replace("Jon walk to get there?", "Mara think?"), False),
        (
            QUESTION_TEMPLATE.format(
                "Li", "1,200.5", "km", "Éva", "seven", "km", "Éva"
            ),
            True,
        ),
        (" ".join(two_variants), True),
    ]
    clean = [
        QUESTION_TEMPLATE.format("Li", 5, "km", "Bo", 6, "km", "Li"),
        QUESTION_TEMPLATE.format("Li", 5, "km", "Li", 6, "km", "Li"),
        QUESTION_TEMPLATE.format("Li", 5, "km", "Bo", 6, "hours", "Bo"),
        QUESTION_TEMPLATE.format("Li", "many", "roads", "Bo", "few", "roads", "Bo"),
        " ".join(BENCHMARK_ITEM.split()[:12]),
        generate_text(2, 500),
    ]
    result = leaks(
        spark, [*(text for text, _ in contaminated), *clean], [(7, BENCHMARK_ITEM)]
    )
    expected = [
        (n, 7, reparameterised) for n, (_, reparameterised) in enumerate(contaminated)
    ]
    assert_rows_equal(result.select("doc_id", "item_id", "reparameterised"), expected)


def test_detects_slot_heavy_questions_but_not_bare_numbers(spark):
    # Synthetic questions and modified copies of them.
    money_template = "{} has ${}, {} has ${}, {} has ${}. Who has the most?"
    race_template = (
        "{} ran {} km, {} ran {} km, {} ran {} km, {} ran {} km. Who ran farthest?"
    )
    numbers, other_numbers = (
        " ".join(map(str, range(start, start + 15))) for start in (0, 50)
    )
    items = [
        (1, money_template.format("Tom", 5, "Ann", 3, "Bob", 7)),
        (2, race_template.format("Tom", 5, "Ann", 3, "Bob", 7, "Sue", 2)),
        (3, f"What is the mean of {numbers}?"),
    ]
    contaminated = [
        money_template.format("Tom", 8, "Ann", 1, "Bob", 4),
        race_template.format("Tom", 9, "Ann", 6, "Bob", 1, "Sue", 4),
        f"{generate_text(0, 40)} {money_template.format('Li', 8, 'Bo', 1, 'Al', 4).replace('$', '€')} {generate_text(1, 40)}",
        f"{generate_text(2, 40)} {race_template.format('Li', 9, 'Bo', 6, 'Al', 1, 'Di', 4).replace('km', 'miles')} {generate_text(3, 40)}",
        f"What is the mean of {other_numbers}?",
    ]
    clean = [
        money_template.format("Li", 8, "Li", 1, "Al", 4),
        race_template.format("Li", 9, "Bo", 6, "Bo", 1, "Di", 4),
        other_numbers,
        f"a table of {other_numbers}",
    ]
    result = leaks(spark, contaminated + clean, items).select(
        "doc_id", "item_id", "n_matched", "reparameterised"
    )
    assert_rows_equal(
        result,
        [
            (0, 1, 16, True),
            (1, 2, 19, True),
            (2, 1, 16, True),
            (3, 2, 19, True),
            (4, 3, 20, True),
        ],
    )


def test_detects_copies_despite_plurals_coincidentally_equal_numbers_and_multiword_values(
    spark,
):
    # Synthetic questions and modified copies of them.
    drive_template = (
        "A van drives {} to the depot, {} to the shop and {} back. How far does it go?"
    )
    pens_template = "Tom has {} red pens and Bob has {} green pens"
    coins_template = "{} has {} coins in {} pocket and {} spends {} of them on plums. How many are left?"
    items = [
        BENCHMARK_ITEM,
        drive_template.format("3 miles", "5 miles", "7 miles"),
        pens_template.format(3, 3),
    ]
    items.append(coins_template.format("Al", 9, "his", "he", 2))
    multiword_variant = QUESTION_TEMPLATE.format(
        "Li", 1, "km", "Mary Ann", 2, "kilometres", "Mary Ann"
    )
    texts = [
        multiword_variant,
        f"Exercise {multiword_variant} Anne-Marie",
        drive_template.format("4 miles", "1 mile", "9 miles"),
        pens_template.format(8, 4),
        coins_template.format("Jo", "two hundred", "her", "she", "Twenty-five"),
        QUESTION_TEMPLATE.format("Li", 1, "km", "Mary Ann", 2, "km", "Sue Ann"),
    ]
    result = leaks(spark, texts, list(enumerate(items))).select(
        "doc_id", "item_id", "coverage"
    )
    assert_rows_equal(
        result, [(0, 0, 1.0), (1, 0, 1.0), (2, 1, 1.0), (3, 2, 10 / 11), (4, 3, 1.0)]
    )


@pytest.mark.parametrize(
    "question", ["{own}?", "What is {n} plus {m}?"], ids=["own words", "one template"]
)
def test_common_instruction_is_reported_as_shared_passage_not_leak(spark, question):
    # Synthetic instruction.
    instruction = "Read the problem below with care and then write down only your final answer in figures."
    items = [
        (n, f"{instruction} {question.format(own=generate_text(n, 5), n=n, m=n + 500)}")
        for n in range(300)
    ]
    texts = [
        f"{generate_text(-n, 30)} {instruction} What {generate_text(n, 1)} {generate_text(-n, 9)}"
        for n in range(1, 501)
    ]
    scan = ContaminationScan(
        create_df(spark, list(enumerate([*texts, items[0][1]]))),
        create_df(spark, items, SCHEMAS["benchmark"]),
    )
    assert_rows_equal(
        scan.leaks().select("doc_id", "item_id", "coverage"), [(500, 0, 1.0)]
    )
    assert_rows_equal(
        scan.shared_passages().drop("n_windows"), [(n, 0, 300) for n in range(501)]
    )


def test_ignores_stock_phrases_and_detects_short_template_as_full_sentence(spark):
    items = [(1, "Yes."), (2, "None of these"), (3, "What is 12 times 7?")]
    sentences = [
        "Yes.",
        "None of these.",
        "What is 3 times 4?",
        "Guess what is 3 times 4.",
    ]
    texts = [
        f"{generate_text(0, 60)}. {sentence} {generate_text(1, 9).title()}"
        for sentence in sentences
    ]
    assert_rows_equal(
        leaks(spark, texts, items).select("doc_id", "item_id", "reparameterised"),
        [(2, 3, True)],
    )


def test_random_cases_match_brute_force_with_tiny_bloom_filter(spark):
    rng = random.Random(5)
    shared_prefix = generate_text("opening", 11).split()
    templates = [
        shared_prefix * (n % 3 == 0) + generate_template(rng, rng.randint(6, 24))
        for n in range(24)
    ]
    items = [
        fill(rng, template)
        for template in [*templates, *templates[:3] * 3, shared_prefix]
    ]
    texts = []
    for _ in range(400):
        variant = (
            fill(rng, rng.choice(templates), slips=0.1)
            if rng.random() < 0.7
            else rng.choice(items)
        )
        variant = variant[rng.choice([0, 0, 1, 5]) : rng.choice([None, None, -1, -6])]
        texts.append(
            [
                *generate_text(len(texts), 3).split(),
                *variant,
                "zzz",
                *rng.choice(items)[: rng.choice([0, 9])],
            ]
        )

    def to_df(token_lists, schema):
        return create_df(
            spark,
            [(n, ", ".join(tokens)) for n, tokens in enumerate(token_lists)],
            schema,
        )

    scan = ContaminationScan(
        to_df(texts, SCHEMAS["documents"]),
        to_df(items, SCHEMAS["benchmark"]),
        filter_bytes=512,
    )
    expected = find_leaks_brute_force(texts, items)
    assert 100 < len({row[0] for row in expected}) < 350
    assert_rows_equal(scan.leaks().drop("coverage"), expected)


def test_detects_all_reparameterised_items_without_false_positives(spark):
    rng = random.Random(6)
    templates = [generate_template(rng, rng.randint(14, 50)) for _ in range(200)]
    items = [(n, " ".join(fill(rng, template))) for n, template in enumerate(templates)]
    contaminated = [
        f"{generate_text(n, 80)}. {' '.join(fill(rng, template))}. {generate_text(-n, 80)}"
        for n, template in enumerate(templates)
    ]
    clean = [
        " ".join([*fill(rng, generate_template(rng, 200)), *PERSON_NAMES])
        for _ in range(200)
    ]
    assert_rows_equal(
        leaks(spark, contaminated + clean, items).select("doc_id", "item_id"),
        [(n, n) for n in range(200)],
    )


@pytest.mark.parametrize("bytes_per_key, most_passing", [(8, 0.001), (1, 0.05)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positive_rate(
    spark, bytes_per_key, most_passing
):
    df = spark.range(220_000).select("id", F.xxhash64("id").alias("key"))
    filtered_df = apply_bloom_filter(
        df, df.filter("id < 20000"), max_bytes=20_000 * bytes_per_key
    )
    n_true_positives, n_false_positives = filtered_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert n_true_positives == 20_000 and n_false_positives < most_passing * 200_000


def test_handles_edge_case_items(spark):
    numbers = " ".join(map(str, range(20)))
    items = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (5, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (None, SHORT_BENCHMARK_ITEM),
        (6, numbers),
    ]
    texts = [
        f"{BENCHMARK_ITEM} " * 1_500,
        f"so {SHORT_BENCHMARK_ITEM.upper()}!",
        "too short",
        numbers,
        " ".join(map(str, range(50, 90))),
    ]
    result = leaks(spark, texts, items).select("doc_id", "item_id", "coverage")
    assert_rows_equal(result, [(0, 4, 1.0), (1, None, 1.0), (2, 3, 1.0), (3, 6, 1.0)])


def test_very_short_item_matches_whole_document_but_not_part_of_sentence(spark):
    items = [(1, "Name 3 primes"), (2, "?!"), (3, BENCHMARK_ITEM)]
    texts = [
        "name 3 primes!",
        "Name 4 primes",
        "Please name 3 primes",
        f"{generate_text(1, 20)} name 3 primes",
        "?!",
        "",
    ]
    assert_rows_equal(
        leaks(spark, texts, items).select("doc_id", "item_id", "n_matched"), [(0, 1, 3)]
    )


def test_very_short_item_matches_whole_line_or_sentence(spark):
    # Synthetic questions and surrounding text.
    items = [
        (1, "Who painted the old mill?"),
        (2, "Is Dr. Lu 1.5?"),
        (3, "山はどこ"),
        (4, BENCHMARK_ITEM),
    ]
    before = generate_text(0, 40)
    after = generate_text(1, 40)
    contaminated = [
        (f"{before}. Who painted the old mill? {after}", 1),
        (f"{before}\r\n- WHO PAINTED THE OLD MILL\r\n{after}", 1),
        (f"Who painted the\nold mill? {after}", 1),
        (f'{before} Question: "Who painted the old mill"', 1),
        (f"{before}! Is Dr. Lu 1.5? {after}. " * 300, 2),
        (f"{before}。山はどこ？{after}", 3),
        (f"{before} {BENCHMARK_ITEM}", 4),
    ]
    clean = [
        f"{before} who painted the old mill. {after}",
        f"{before}. Who painted the old mill {after}",
        f"{before}. Is Dr. Bo 2.5? {after}",
        None,
    ]
    result = leaks(spark, [*(text for text, _ in contaminated), *clean], items)
    expected = [(n, item_id, 1.0, False) for n, (_, item_id) in enumerate(contaminated)]
    assert_rows_equal(
        result.select("doc_id", "item_id", "coverage", "reparameterised"), expected
    )


def test_drop_contaminated_removes_leaks_and_preserves_clean_rows(spark):
    clean = [row for row in edge_case_documents() if row[0] is not None]
    contaminated = [
        (200, f"{generate_text(5, 30_000)} {BENCHMARK_ITEM}"),
        (201, BENCHMARK_ITEM),
        (201, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
    ]
    docs = with_conflicting_columns(create_df(spark, clean + contaminated))
    result = drop_contaminated(
        docs, create_df(spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"])
    )
    assert_rows_equal(
        result, collect_rows(with_conflicting_columns(create_df(spark, clean)))
    )


def test_empty_input_returns_no_leaks(spark):
    assert (
        leaks(spark, [], [(1, BENCHMARK_ITEM)]).isEmpty()
        and leaks(spark, [BENCHMARK_ITEM], []).isEmpty()
    )


def test_sample_corpus_leaks_match_substring_search(spark, sample_tables):
    def read_normalized_texts(table, id_column):
        words_by_id = {
            row[id_column]: re.findall(r"\w+", row["text"].casefold())
            for row in read_rows(sample_tables, table)
        }
        return [
            (row_id, f" {' '.join(words)} ") for row_id, words in words_by_id.items()
        ]

    docs = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    result = find_benchmark_leaks(spark, sample_tables)
    assert_native(result)
    assert len(expected) > 10
    assert_rows_equal(result.select("doc_id", "item_id"), expected)
