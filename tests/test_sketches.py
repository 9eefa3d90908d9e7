"""Tests that sketch estimates stay within their stated error bounds."""

from collections import defaultdict
from datetime import timedelta

import pytest

from tallyport.operators.sketches import estimate_duplicate_rates, find_frequent_values
from tallyport.queries import sketches, terms
from tallyport.runtime import local_frame
from tests.support import run_sql

KEYS = {
    "video_stream": ("udate", terms.VIDEO_KEY),
    "tv_streaming": ("date", terms.TV_KEY),
    "checkout_hits": ("udate", terms.HIT_KEY),
    "site_traffic": ("date", terms.TRAFFIC_KEY),
    "loan_applications": ("udate", terms.LOAN_KEY),
}


def test_estimates_distinct_keys_per_month(spark, any_tables):
    query = " UNION ALL ".join(
        f"""SELECT '{table}', date_trunc('month', {date_col})::date, count(*), count(DISTINCT ({key}))
            FROM {table} GROUP BY ALL"""
        for table, (date_col, key) in KEYS.items()
    )
    exact = {row[:2]: row[2:] for row in run_sql(any_tables, query).fetchall()}
    for row in sketches.approx_duplicate_screen(spark, any_tables).collect():
        n_rows, n_keys = exact.pop(row[:2])
        assert row.n_rows == n_rows >= row.approx_keys >= 1
        assert row.approx_keys == pytest.approx(n_keys, rel=0.05, abs=2)
        assert row.surplus_share == 1 - row.approx_keys / n_rows
    assert not exact


def test_same_value_in_different_columns_counts_as_distinct_keys(spark):
    rows = [(None, *values) for n in "0123456789" for values in ((n, None), (None, n))]
    df = local_frame(spark, rows, "udate date, city string, province string")
    assert estimate_duplicate_rates({"t": df}).first().approx_keys == 20


def test_estimates_daily_and_rolling_28_day_cardinality(spark, any_tables):
    values = defaultdict(list)
    query = (
        "SELECT udate, domain, path, params FROM checkout_hits WHERE udate IS NOT NULL"
    )
    for day, *url_parts in run_sql(any_tables, query).fetchall():
        for column, value in zip(("domain", "path", "params"), url_parts):
            values[day, column] += [] if value is None else [value]
    rows = sketches.approx_dimension_cardinality(spark, any_tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(values)
    for day, column, n_values, approx_day, approx_28_days in rows:
        window_values = {
            v for lag in range(28) for v in values[day - timedelta(days=lag), column]
        }
        assert n_values == len(values[day, column])
        assert approx_day == pytest.approx(len(set(values[day, column])), rel=0.05)
        assert approx_28_days == pytest.approx(len(window_values), rel=0.05)


def test_approx_quantiles_are_within_rank_error(spark, any_tables):
    query = """SELECT topic, feed, date_trunc('month', date)::date, list(uniquevisitors)
                FROM site_traffic WHERE uniquevisitors IS NOT NULL GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in run_sql(any_tables, query).fetchall()}
    for row in sketches.approx_visitor_quantiles(spark, any_tables).collect():
        values = exact.pop(row[:3])
        assert (row.n_rows, row.max_visitors) == (len(values), max(values))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.002
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.002
            ) * len(values)
    assert not exact


def assert_heavy_hitters(df, counts):
    total = sum(counts.values())
    estimates = {row[:-1]: row.approx_rows for row in df.collect()}
    assert {value for value, count in counts.items() if count >= total / 1000} <= set(
        estimates
    )
    for value, estimate in estimates.items():
        assert counts[value] >= total / 2000 >= abs(estimate - counts[value])


def test_finds_frequent_urls_matching_no_rule(spark, any_tables):
    query = f"""SELECT domain, path, count(*) FROM checkout_hits hits
                WHERE NOT {terms.ANY_RULE_HOLDS_SQL} GROUP BY ALL"""
    counts = {row[:2]: row[2] for row in run_sql(any_tables, query).fetchall()}
    assert_heavy_hitters(sketches.approx_frequent_urls(spark, any_tables), counts)


def test_finds_frequent_values_when_long_tail_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr("if(id % 10 = 0, -(id % 1000), id) AS page")
    counts = {(-page,): 400 for page in range(0, 1000, 10)}
    counts |= {(page,): 1 for page in range(400_000) if page % 10}
    assert_heavy_hitters(find_frequent_values(df, ["page"]), counts)
    assert find_frequent_values(df.where("page > 1e9"), ["page"]).collect() == []
