"""Test the data quality checks against manually computed results."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tallyport.functions.change import pct_change
from tallyport.operators import checks
from tallyport.operators.gaps import fill_calendar
from tallyport.operators.merging import union_feeds
from tallyport.runtime import local_frame
from tallyport.settings import CheckWindow
from tests.support import assert_rows


def january_date(day):
    return day and date(2024, 1, day)


WINDOW = CheckWindow(run_date=january_date(8), first_day=january_date(2))


def test_swings_use_rounded_pct_change_between_available_dates(spark):
    totals = {4: 5, 5: 100, 6: 110, 7: 99, 8: 0, 9: 0, 10: 20_000, 12: 22_015, 13: None}
    totals |= {14: 100_000, 15: 110_004, 16: 0, 17: None}
    rows = [(january_date(day), visitors) for day, visitors in totals.items()]
    visitors_df = local_frame(spark, rows, "udate date, uniquevisitors int")
    flagged = {
        r.udate.day: r.pct_diff
        for r in checks.recent_swings(visitors_df, WINDOW).collect()
    }
    assert flagged == {8: -100.0, 10: 999999.99, 12: 10.08, 16: -100.0, 17: 999999.99}


def test_pct_change_rounds_half_away_from_zero_at_every_magnitude(spark):
    scales = (1, -3, 10**13)
    pairs = [
        (k * (20_000 + step), k * 20_000)
        for step in range(-2011, 2012, 2)
        for k in scales
    ]
    pairs_df = local_frame(spark, pairs, "now bigint, before bigint")
    changes_df = pairs_df.select("*", pct_change(col("now"), col("before")))
    for current, previous, change in changes_df.collect():
        exact = Decimal(100 * (current - previous)) / previous
        assert change == float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_empty_table_reports_all_and_only_due_dates_as_missing(spark):
    tables = {"empty": local_frame(spark, [], "udate date")}
    assert_rows(
        checks.missing_dates(tables, WINDOW),
        [("empty", january_date(d)) for d in range(2, 6)],
    )
    assert checks.missing_dates(
        tables, CheckWindow(january_date(4), january_date(2))
    ).isEmpty()


def test_rows_that_differ_only_in_measures_are_duplicates(spark):
    rows = [
        (1, None, 5, 1),
        (1, None, 5, 2),
        (2, "", 5, 1),
        (2, None, 5, 1),
        (3, "a", 5, 1),
    ]
    rows += [
        (3, "a", 6, 1),
        (4, "a", 5, 1),
        (4, "a ", 5, 1),
        (None, "a", 5, 1),
        (None, "a", 5, 1),
    ]
    loans_df = local_frame(
        spark,
        [(january_date(9), january_date(day), *rest) for day, *rest in rows],
        "udate date, date date, city string, loanamount int, pageviews int",
    )
    assert_rows(
        checks.duplicated_dates({"loans": loans_df}),
        [("loans", january_date(1)), ("loans", None)],
    )
    assert (
        checks.duplicated_dates(
            {"loans": loans_df}, ["pageviews", "loanamount"]
        ).count()
        == 3
    )


def test_fill_calendar_returns_one_row_per_series_and_day(spark):
    days_by_series = {
        "undated": [None],
        "outside": [1, 9, 12],
        "inside": [None, 3, 4],
        "edges": [2, 5],
    }
    rows = [
        (name, january_date(day), 1)
        for name, days in days_by_series.items()
        for day in days
    ]
    daily_df = local_frame(spark, rows, "name string, day date, value int")
    expected = [
        (name, january_date(day), 1 if day in days else None)
        for name, days in days_by_series.items()
        for day in range(2, 6)
    ]
    assert_rows(fill_calendar(daily_df, "day", ["name"], WINDOW), expected)


def test_feeds_are_unioned_by_position_and_cast_to_history_schema(spark):
    history_df = local_frame(spark, [("a", 1)], "city string, pageviews int")
    merged_df = union_feeds(
        history_df, local_frame(spark, [("a", "1")], "x string, y string")
    )
    assert merged_df.dtypes == history_df.dtypes
    assert_rows(merged_df, [("a", 1)] * 2)
    with pytest.raises(ValueError, match="has 2 columns"):
        union_feeds(history_df, history_df.drop("city"))
