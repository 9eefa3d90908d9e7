"""Operator tests with small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

from tallyport.functions.url_rules import Condition, UrlRule
from tallyport.operators import (
    checkouts,
    checks,
    duplicates,
    gaps,
    merging,
    reconciliation,
    swings,
)
from tallyport.queries.duplicates import duplicate_sources
from tallyport.runtime import local_frame
from tallyport.settings import CheckWindow
from tests.support import assert_rows, write_tables

HISTORY, UPLOAD = "batch", "auto_upload"


def may_date(day: int) -> date:
    return date(2014, 5, 1) + timedelta(days=day - 1)


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2014, 5, day, hour)


def views(spark, rows):
    schema = "feed string, delivered_at timestamp_ntz, udate date, city string, uniquevisitors int"
    return local_frame(spark, rows, schema)


def traffic(spark, rows):
    schema = "topic string, date date, countrycode string, uniquevisitors int"
    return local_frame(spark, rows, schema)


def test_replayed_checks_use_only_rows_delivered_before_5am_cutoff(spark):
    rows = [
        (UPLOAD, at(2), may_date(1), "a", 100),
        (UPLOAD, at(4), may_date(3), "a", 100),
        (UPLOAD, at(5, 4), may_date(4), "a", 111),
        (UPLOAD, at(6, 5), may_date(2), "a", 100),
        (UPLOAD, at(7), may_date(1), "a", 1),
    ]
    result_df = checks.replay_checks(
        views(spark, rows), may_date(5), CheckWindow(may_date(8), may_date(1))
    )
    expected = [
        (may_date(5), 1, 0, 1),
        (may_date(6), 1, 0, 1),
        (may_date(7), 0, 1, 0),
        (may_date(8), 1, 1, 0),
    ]
    assert_rows(result_df, expected)


def test_scorecard_compares_days_across_month_boundaries_and_gaps(spark):
    totals = [(28, 50), (29, 100), (30, 55), (30, 55), (32, 200), (33, 200), (None, 9)]
    df = traffic(spark, [("t", day and may_date(day), "US", n) for day, n in totals])
    scorecard_df = checks.quality_scorecard(
        df, ["topic"], CheckWindow(may_date(36), may_date(29))
    )
    assert_rows(
        scorecard_df,
        [("t", may_date(1), 3, 1, 1, 1, 0), ("t", may_date(32), 2, 0, 0, 1, 1)],
    )


def test_restatement_history_versions_reverted_values_but_skips_unchanged(spark):
    deliveries = [(1, 5), (1, None), (2, 5), (3, None), (4, None), (5, 5)]
    df = views(spark, [(UPLOAD, at(day), None, "a", n) for day, n in deliveries])
    versions = [(1, 5, at(1), at(3)), (2, None, at(3), at(5)), (3, 5, at(5), None)]
    assert_rows(
        merging.build_restatement_history(df),
        [(None, "a", *version) for version in versions],
    )


def test_attributes_duplicates_to_earliest_source_file(spark, tmp_path):
    first_file = "batch/a/b/d/z"
    later_file = "batch/a/b/d/a"
    sidecar = "batch/a/b/.schema"
    lines = {
        first_file: ["|x|1", "|x|2", "|y|1", "bad"],
        later_file: ["\\N|x|3", "|y|1", "|y|1", "|X|1", "bad"],
    }
    arrivals = {first_file: at(1), later_file: at(2), sidecar: at(1)}
    folder = write_tables(
        tmp_path,
        feed_objects=[
            dict(object_key=k, size_bytes=1, modified_at=t) for k, t in arrivals.items()
        ],
        feed_sidecars=[dict(object_key=sidecar, body="udate|city|pageviews")],
        feed_lines=[
            dict(object_key=key, line_no=line_no, line=line)
            for key in lines
            for line_no, line in enumerate(lines[key])
        ],
        column_types=[dict(column_name="udate", sql_type="date")],
    )
    expected = [
        ("a$b", first_file, first_file, 1, 1),
        ("a$b", first_file, later_file, 3, 2),
    ]
    assert_rows(duplicate_sources(spark, folder), expected)


def test_assigns_one_cause_per_duplicate_key(spark):
    records = {
        "overlap": [(HISTORY, 1, 5), (UPLOAD, 2, 5)],
        "revised": [(UPLOAD, 1, 5), (UPLOAD, 2, None), (UPLOAD, 2, None)],
        None: [(UPLOAD, 1, None)] * 2,
        "single": [(UPLOAD, 1, 5)],
    }
    rows = [
        (feed, at(day), may_date(1), city, n)
        for city in records
        for feed, day, n in records[city]
    ]
    causes = [
        ("both_feeds", 1, 1, 0),
        ("redelivered", 1, 2, 1),
        ("same_delivery", 1, 1, 0),
    ]
    result_df = duplicates.count_duplicates_by_cause({"t": views(spark, rows)})
    assert_rows(result_df, [("t", may_date(1), *cause) for cause in causes])


def test_attributes_variation_to_largest_change_breaking_ties_by_lowest_value(spark):
    visitors = {
        1: {"US": 70, "DE": 30},
        3: {"US": 100, "FR": 30, None: 30},
        4: {"US": 176},
    }
    df = traffic(
        spark,
        [
            ("t", may_date(day), *entry)
            for day in visitors
            for entry in visitors[day].items()
        ],
    )
    result_df = swings.attribute_variation(df, "date", ["countrycode"])
    assert_rows(
        result_df, [(may_date(3), "countrycode", may_date(1), "DE", 0, 30, -30)]
    )


def test_weekday_anomalies_use_same_weekday_median_as_baseline(spark):
    totals = {1: 100, 8: 120, 15: 121, 22: None, 29: 60, 36: 108, 2: 0, 9: 0, 16: 5}
    df = traffic(spark, [("t", may_date(day), "US", n) for day, n in totals.items()])
    expected = [
        ("t", may_date(29), 60, 120.0, 3, 0.5),
        ("t", may_date(16), 5, 0.0, 2, None),
    ]
    assert_rows(swings.find_weekday_anomalies(df, "date", ["topic"]), expected)


def test_reports_outages_only_within_segment_date_range_when_topic_has_data(spark):
    segment_days = [(1, "US"), (2, None), (4, "us"), (5, "US"), (6, "DE")]
    df = traffic(
        spark, [("t", may_date(day), country, 1) for day, country in segment_days]
    )
    result_df = gaps.find_segment_outages(df, "countrycode", CheckWindow(may_date(20)))
    assert_rows(
        result_df,
        [("t", "US", may_date(day), may_date(1), may_date(5), 0.4) for day in (2, 4)],
    )


def test_reconciles_feed_totals_on_overlapping_dates(spark):
    history = [
        ("equal", 1),
        ("equal", 2),
        ("differs", 1),
        ("unknown", None),
        ("old", 7),
    ]
    upload = [("equal", 3), ("differs", None), ("unknown", None), (None, 4), ("new", 4)]
    rows = [(HISTORY, at(1), may_date(1), *row) for row in history] + [
        (HISTORY, at(1), may_date(2), "a", 1)
    ]
    rows += [(UPLOAD, at(2), may_date(1), *row) for row in upload]
    result_df = reconciliation.reconcile_feeds(views(spark, rows), ["udate"])
    assert_rows(result_df, [(may_date(1), 1, 2, 2, 1, 11, 11)])


def test_reconciles_table_copies_as_row_multisets(spark):
    matching = ("t", may_date(1), None, 1)
    duplicated = ("t", may_date(2), "US", 1)
    changed = ("t", None, "US", 1)
    main_df = traffic(spark, [matching, matching, duplicated, changed])
    second_df = traffic(
        spark, [matching, matching, duplicated, duplicated, ("t", None, "US", None)]
    )
    result_df = reconciliation.reconcile_copies(main_df, second_df, "date")
    assert_rows(result_df, [(may_date(2), 1, 2, 0, 1), (None, 1, 1, 1, 1)])


def test_near_miss_fails_exactly_one_of_multiple_conditions(spark):
    rules = [
        UrlRule(1, (Condition("path_like", "/pay%"), Condition("params_equals", "ok"))),
        UrlRule(2, (Condition("domain_equals", "shop"),)),
    ]
    pages = [("a", "/PAY/1", "OK", 2), ("b", "/pay", "OK", 3), ("a", None, "ok", None)]
    pages += [
        ("a", "/pay", "ok", 1),
        ("shop", "/pay", "no", 1),
        ("a", "/cart", "no", 1),
    ]
    hits_df = local_frame(
        spark, pages, "domain string, path string, params string, uniqueguids int"
    )
    expected = [(1, "params_equals", "OK", 2, 5), (1, "path_like", None, 1, 0)]
    assert_rows(checkouts.near_misses(hits_df, rules), expected)
