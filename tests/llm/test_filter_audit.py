import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from filewharf.llm.filter_audit import Filter, FilterAudit, duplicate_text, too_short
from filewharf.llm.queries import audit_filter_orders
from filewharf.llm.queries_sql import FILTER_STEPS_IN_ALL_ORDERS
from filewharf.llm.tables import SCHEMAS
from filewharf.sources.output import Output
from tests.llm.corpus import (
    assert_matches_sql_columns,
    create_df,
    edge_case_documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.settings import changed_settings

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def get_failed_filters(doc_id, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failures = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(
            None not in (doc_id, other_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in docs
        ),
    }
    return {name for name, failed in failures.items() if failed}


def audit_filter_permutations(docs, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    evaluated_docs = [
        (source or "", doc_id, get_failed_filters(doc_id, text or "", docs))
        for doc_id, text, source in docs
    ]
    rows, shapley = [], Counter()
    for source in {row[0] for row in evaluated_docs}:
        source_docs = [row[1:] for row in evaluated_docs if row[0] == source]
        for order in permutations("ABCDE"):
            remaining = source_docs
            for step, name in enumerate(order, 1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                n_redundant = sum(
                    name in failed and not failed.isdisjoint(order[: step - 1])
                    for _, failed in source_docs
                )
                n_unique = sum(failed == {name} for _, failed in source_docs)
                removed_per_label = [
                    sum(doc_id in labelled_ids for doc_id in removed_ids)
                    for labelled_ids in (good_ids, toxic_ids)
                ]
                rows.append(
                    (
                        source,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed_ids),
                        n_redundant,
                        n_unique,
                        *removed_per_label,
                    )
                )
                shapley[source, name] += len(removed_ids)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows]


def test_all_permutations_match_sequential_filtering(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        generate_text(1, 30),
        generate_text(2, 60),
        "again " * 45,
        "LOUD " * 9,
        "#",
    ]
    random_texts = [
        " ".join(fragment for fragment in fragments if rng.random() < 0.5)
        for _ in range(120)
    ]
    boundary_texts = [
        generate_text(3, 49),
        generate_text(3, 50),
        "A" + "é" * 18,
        "A" + "é" * 19,
    ]
    boundary_texts += [generate_text(4, 64) + " x" * n for n in (36, 37)]
    rows = [
        *edge_case_documents(),
        *enumerate(random_texts + boundary_texts, 100),
        (None, random_texts[0]),
        (100, "another text, one id"),
    ]
    docs = [(*row, rng.choice(["web", "web", "books", "", None])) for row in rows] + [
        (900, generate_text(77, 80), "clean")
    ]
    labels = [
        (rng.choice([None, *range(230)]), *rng.choices([0, 1, None], k=2))
        for _ in range(200)
    ]
    create_df(spark, docs, DOCUMENTS_SCHEMA).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows_equal(
        audit_filter_orders(spark, tmp_path), audit_filter_permutations(docs, labels)
    )


def test_custom_filters_write_id_tables_without_shuffling_exploded_rows(
    spark, tmp_path
):
    rows = [
        (1, "a b", "x"),
        (2, "a b", "x"),
        (3, "a", "x"),
        (4, "spam spam", "y"),
        (5, "b c", "y"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA).withColumnRenamed("source", "site")
    )
    docs = docs.withColumns(
        dict.fromkeys(["part", "prefix", "next", "bit", "measure"], F.lit(0))
    )
    labels = with_conflicting_columns(create_df(spark, [(2, 1, 0)], SCHEMAS["labels"]))
    filters = {
        "short": too_short(2),
        "copy": duplicate_text(),
        "spam": Filter(F.array_contains("words", "spam")),
    }
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        audit = FilterAudit(docs, filters, labels, "site", Output(spark, tmp_path))
        plan = get_executed_plan(audit.transitions())
        steps = audit.steps(" > ").filter(
            "part = 'x' AND filter_order = 'spam > copy > short'"
        )
        assert_rows_equal(
            steps.select("filter", "kept", "good_lost"),
            [("spam", 3, 0), ("copy", 2, 1), ("short", 1, 0)],
        )
    assert (
        "LeftAnti" in plan
        and "LeftSemi" in plan
        and "Cartesian" not in plan
        and "NestedLoop" not in plan
    )
    assert not re.search(
        r"Exchange hashpartitioning\(row_id.*ENSURE_REQUIREMENTS.*\n.*(Generate|prefix)",
        plan,
    )
    assert_rows_equal(
        audit.survivors(["short", "spam"]).select("doc_id"), [(1,), (2,), (5,)]
    )
    assert_rows_equal(
        Output(spark, tmp_path).table("failing/copy").read().select("doc_id"), [(2,)]
    )


def test_empty_input_returns_no_rows(spark):
    filters = {"short": too_short(2), "copy": duplicate_text()}
    assert (
        FilterAudit(
            create_df(spark, [], DOCUMENTS_SCHEMA),
            filters,
            create_df(spark, [], SCHEMAS["labels"]),
        )
        .steps()
        .isEmpty()
    )


def test_sample_corpus_matches_reference_sql(spark, sample_tables):
    assert_matches_sql_columns(
        audit_filter_orders(spark, sample_tables),
        FILTER_STEPS_IN_ALL_ORDERS,
        sample_tables,
    )


def test_contributions_overlaps_and_cheapest_order_match_brute_force_for_seven_filters(
    spark,
):
    rng, names = random.Random(4), "abcdefg"
    # Each text consists of the names of the filters it fails.
    texts = [
        "".join(name for n, name in enumerate(names) if rng.random() < n / 12)
        for _ in range(150)
    ]
    docs = [
        (doc_id, text, rng.choice(["web", "books"]))
        for doc_id, text in enumerate(texts)
    ]
    labels = create_df(
        spark,
        [(n, int(n % 2 == 0), int(n % 5 == 0)) for n in range(150)],
        SCHEMAS["labels"],
    )
    filters = {name: Filter(F.col("text").contains(name)) for name in names}
    audit = FilterAudit(create_df(spark, docs, DOCUMENTS_SCHEMA), filters, labels)

    contributions, overlaps = [], []
    for source in ("web", "books"):
        for name in names:
            failing = {
                doc_id: text
                for doc_id, text, doc_source in docs
                if doc_source == source and name in text
            }
            # Every filter a document fails is equally likely to run first, so they split the credit evenly.
            shapley_values = [
                sum(1 / len(failing[n]) for n in failing if n % modulus == 0)
                for modulus in (1, 2, 5)
            ]
            contributions.append(
                (
                    source,
                    name,
                    len(failing),
                    list(failing.values()).count(name),
                    *shapley_values,
                )
            )
            overlap_counts = {
                other: sum(other in text for text in failing.values())
                for other in names
                if other != name
            }
            overlaps += [
                (source, name, other, n, len(failing) - n)
                for other, n in overlap_counts.items()
            ]
    assert_rows_equal(audit.contributions(), contributions)
    assert_rows_equal(audit.overlaps(), overlaps)

    def compute_cost(order):
        remaining, total = set(range(len(texts))), 0
        for name in order:
            remaining, total = {
                n for n in remaining if name not in texts[n]
            }, total + costs[name] * len(remaining)
        return total

    costs = {name: rng.randint(1, 9) for name in names}
    assert tuple(audit.cheapest_order(costs)) == min(
        permutations(names), key=compute_cost
    )


def test_empty_input_has_no_contributions_and_orders_filters_by_name(spark):
    filters = {"short": too_short(5), "copy": duplicate_text()}
    audit = FilterAudit(
        create_df(spark, [], DOCUMENTS_SCHEMA),
        filters,
        create_df(spark, [], SCHEMAS["labels"]),
    )
    assert audit.contributions().isEmpty() and audit.overlaps().isEmpty()
    assert audit.cheapest_order({"short": 1, "copy": 2}) == ["copy", "short"]
