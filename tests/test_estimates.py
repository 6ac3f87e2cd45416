"""Check that approximate aggregations stay within their error bounds of the exact results."""

import math

from filewharf.plans import transfers, transfers_sql
from tests.support.compare import collect_rows, run_sql
from tests.support.tables import at, make_response_row


def assert_distinct_counts_are_close(spark, tables):
    exact = {
        period: counts
        for period, *counts in collect_rows(
            run_sql(transfers_sql.EXACT_DISTINCT_DOWNLOADS, tables)
        )
    }
    approx = collect_rows(transfers.approx_distinct_downloads(spark, tables))
    assert sorted(period for period, *_ in approx) == sorted(exact)
    for period, n_rows, *estimates in approx:
        assert n_rows == exact[period][0]
        assert all(
            abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
            for estimate, exact_count in zip(estimates, exact[period][1:])
        )


def assert_percentiles_are_close(spark, tables):
    exact = {
        (month, metric): v
        for month, metric, v in collect_rows(
            run_sql(transfers_sql.SORTED_TRANSFER_VALUES, tables)
        )
    }
    approx = collect_rows(transfers.approx_transfer_percentiles(spark, tables))
    assert sorted(row[:3] for row in approx) == sorted(
        (*key, pct) for key in exact for pct in (50, 90, 99)
    )
    for month, metric, pct, n_values, estimate in approx:
        values = exact[month, metric]
        min_rank = math.floor((pct / 100 - 0.005) * n_values)
        max_rank = math.ceil((pct / 100 + 0.005) * n_values)
        assert n_values == len(values)
        assert estimate in values[max(min_rank, 1) - 1 : max_rank]


def assert_hot_urls_are_close(spark, tables):
    exact = dict(collect_rows(run_sql(transfers_sql.EXACT_URL_COUNTS, tables)))
    approx = dict(collect_rows(transfers.approx_hot_urls(spark, tables)))
    n_total = sum(exact.values())
    assert {url for url, n in exact.items() if n >= 0.005 * n_total} <= set(approx)
    assert all(
        exact[url] >= 0.004 * n_total and abs(n - exact[url]) <= 0.001 * n_total
        for url, n in approx.items()
    )


def test_distinct_counts(spark, tables):
    assert_distinct_counts_are_close(spark, tables)


def test_percentiles(spark, tables):
    assert_percentiles_are_close(spark, tables)


def test_hot_urls(spark, tables):
    assert_hot_urls_are_close(spark, tables)


def test_error_bounds_hold_when_cardinality_far_exceeds_sketch_size(spark, make_tables):
    names = (
        ["just hot"] * 450
        + ["just cold"] * 359
        + [f"rare{n}" for n in range(59_191)]
        + ["a third"] * 30_000
    )
    rows = [
        make_response_row(
            n, name, name.encode(), elapsed_ms=n * n % 9973, started_at=at(minutes=n)
        )
        for n, name in enumerate(names)
    ]
    tables = make_tables(download_responses=rows)
    assert_distinct_counts_are_close(spark, tables)
    assert_percentiles_are_close(spark, tables)
    assert_hot_urls_are_close(spark, tables)
