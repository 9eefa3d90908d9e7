"""Test models against reference implementations and on held-out data."""

import math
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean, median, pstdev

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit, lower

from tallyport.functions.url_rules import is_matched, read_rules
from tallyport.models import addresses, loans, visitors
from tallyport.operators.checkouts import match_url_rules
from tallyport.queries import models
from tallyport.queries.defaults import WINDOW, read_hits_and_rules
from tallyport.queries.terms import ANY_RULE_HOLDS_SQL
from tallyport.runtime import local_frame, materialize
from tallyport.sources.tables import read_table
from tests.support import assert_rows, run_sql


def daily_totals(folder, series_columns="topic"):
    query = f"""SELECT {series_columns}, date, sum(uniquevisitors) FROM site_traffic
                    WHERE date IS NOT NULL GROUP BY ALL"""
    totals = defaultdict(dict)
    for *key, day, total in run_sql(folder, query).fetchall():
        totals[tuple(key)][day] = total
    return totals


def test_baseline_matches_least_squares_fit(spark, any_tables):
    days = [WINDOW.first_day + timedelta(days=n) for n in range(WINDOW.n_days)]
    features = {day: [*np.eye(7)[day.weekday()], (day - days[0]).days] for day in days}
    expected = []
    for (topic,), totals in daily_totals(any_tables).items():
        training_days = [day for day in days if (totals.get(day) or 0) > 0]
        if (
            len(training_days) >= 14
            and len({day.weekday() for day in training_days}) == 7
        ):
            log_totals = np.log([totals[day] for day in training_days])
            weights = np.linalg.lstsq(
                np.array([features[day] for day in training_days]), log_totals
            )[0]
            for day in days:
                total = totals.get(day)
                fitted = math.exp(weights @ features[day])
                ratio = None if total is None else total / fitted
                expected.append((topic, day, total, fitted, ratio))
    assert_rows(models.visitor_baseline_model(spark, any_tables), expected)


def test_alert_thresholds_match_iterative_sigma_clipping(spark, any_tables):
    expected = []
    for series_key, totals in daily_totals(any_tables, "topic, countrycode").items():
        pairs = [
            (total, totals.get(day - timedelta(days=1)))
            for day, total in totals.items()
        ]
        inliers = changes = [
            math.log(a / b) for a, b in pairs if (a or 0) > 0 and (b or 0) > 0
        ]
        for n_passes in range(len(changes) if len(changes) > 1 else 0):
            mean, max_deviation = fmean(inliers), 3 * pstdev(inliers)
            next_inliers = [
                change
                for change in inliers
                if abs(change - mean) <= max_deviation + 1e-9
            ]
            if next_inliers == inliers:
                bounds = (
                    math.exp(mean - max_deviation),
                    math.exp(mean + max_deviation),
                )
                expected.append(
                    (*series_key, len(changes), len(inliers), n_passes, *bounds)
                )
                break
            inliers = next_inliers
    assert_rows(models.robust_swing_thresholds(spark, any_tables), expected)


def test_raking_weights_match_reference_after_20_iterations(spark, any_tables):
    query = """
        SELECT topic, date_trunc('month', date)::date AS month, platform, gender, age,
            sum(uniquevisitors)::bigint AS visitors
        FROM site_traffic WHERE date IS NOT NULL AND uniquevisitors > 0 GROUP BY ALL ORDER BY ALL"""
    cells = (
        run_sql(any_tables, query)
        .df()
        .assign(weighted=lambda cells: cells.visitors * 1.0)
    )

    def sum_by_group(column, *group_columns):
        return cells.groupby(["topic", *group_columns], dropna=False)[column].transform(
            "sum"
        )

    for dimension in ["platform", "gender", "age"] * 20:
        target = (
            sum_by_group("visitors", "month")
            * sum_by_group("visitors", dimension)
            / sum_by_group("visitors")
        )
        cells["weighted"] *= target / sum_by_group("weighted", "month", dimension)
    rows = zip(run_sql(any_tables, query).fetchall(), cells.weighted / cells.visitors)
    assert_rows(
        models.panel_raking_weights(spark, any_tables), [(*row, w) for row, w in rows]
    )


def test_forecast_outperforms_historical_median(spark, sample_tables):
    medians = {
        topic: median(
            v for d, v in totals.items() if d < models.FORECAST_START and v is not None
        )
        for (topic,), totals in daily_totals(sample_tables).items()
    }
    rows = models.visitor_forecast(spark, sample_tables).collect()
    eval_rows = [row for row in rows if (row.actual or 0) > 0]
    assert len(rows) == 28 * len(medians) and len(eval_rows) >= 400
    error = median(abs(row.forecast / row.actual - 1) for row in eval_rows)
    assert error < 0.5 * median(
        abs(medians[row.topic] / row.actual - 1) for row in eval_rows
    )


def test_forecast_does_not_leak_future_data(spark, awkward_tables):
    traffic_df = read_table(spark, awkward_tables, "site_traffic")
    start = models.FORECAST_START
    zero_traffic_df = traffic_df.withColumns(
        {"topic": lit("silent"), "uniquevisitors": lit(0)}
    )
    traffic_df = traffic_df.union(zero_traffic_df)
    rows = visitors.forecast(traffic_df, start).drop("actual").collect()
    assert_rows(
        visitors.forecast(traffic_df.where(col("date") < start), start).drop("actual"),
        rows,
    )
    assert all(0 <= row.forecast < math.inf for row in rows)
    assert {row.forecast for row in rows if row.topic == "silent"} == {0}


def test_approval_model_outperforms_base_rate_on_held_out_data(spark, sample_tables):
    rows = models.loan_approval_model(spark, sample_tables).collect()
    base_rate_query = """SELECT avg((lower(approved) = 'yes')::int) FROM loan_applications
                 WHERE delivered_at < '2014-10-01' AND lower(approved) IN ('yes', 'no')"""
    (base_rate,) = run_sql(sample_tables, base_rate_query).fetchone()

    def log_loss(row, probability):
        return -row.n_yes * math.log(probability) - row.n_no * math.log(1 - probability)

    assert sum(log_loss(r, r.p_approved) for r in rows) < 0.8 * sum(
        log_loss(r, base_rate) for r in rows
    )


@pytest.mark.parametrize("earlier_rows", ["true", "approved = 'yes'", "false"])
def test_scores_all_held_out_profiles_regardless_of_training_data(
    spark, awkward_tables, earlier_rows
):
    applications_df = read_table(spark, awkward_tables, "loan_applications")
    filtered_df = applications_df.where(
        f"delivered_at >= '2014-10-01' OR {earlier_rows}"
    )
    rows = loans.predict_approval_probabilities(
        filtered_df, models.TRAINING_CUTOFF
    ).collect()
    profiles_query = """
        SELECT topic, loanamount, loanpurpose, creditscore,
            count(*) FILTER (lower(approved) = 'yes') AS n_yes,
            count(*) FILTER (lower(approved) = 'no') AS n_no, count(*) - n_yes - n_no
        FROM loan_applications WHERE delivered_at >= '2014-10-01' GROUP BY 1, 2, 3, 4"""
    assert_rows(
        [row[:-1] for row in rows], run_sql(awkward_tables, profiles_query).fetchall()
    )
    assert all(0 < row.p_approved < 1 for row in rows)


def test_unseen_checkout_urls_score_higher_than_other_urls(spark, sample_tables):
    rows = models.checkout_url_classifier(spark, sample_tables).collect()
    labels_query = f"""
        SELECT *, {ANY_RULE_HOLDS_SQL} FROM (
            SELECT domain, path, params FROM checkout_hits
            GROUP BY ALL HAVING min(delivered_at) >= '2014-10-01') hits"""
    assert_rows(
        [row[:-1] for row in rows], run_sql(sample_tables, labels_query).fetchall()
    )
    matched_scores, unmatched_scores = (
        [r.score for r in rows if r.matched == label] for label in (True, False)
    )
    assert np.greater.outer(matched_scores, unmatched_scores).mean() > 0.98


def test_suggested_rules_wildcard_numbers_and_exclude_failed_purchases(spark):
    # Synthetic URLs for an online shop.
    pages = [
        ("Shop.example", "/order/17/Thank-you", "session=1"),
        ("shop.example", "/order/9/thank-you", None),
        ("shop.example", "/pay", "success"),
        ("shop.example", "/pay", "unsuccessful"),
        ("shop.example", "/confirm", ""),
        ("shop.example", "/confirm", "cancelled"),
        ("shop.example", "/cart", ""),
        ("shop.example", "/order/complete", "id=1"),
        ("shop.example", "/order/complete", "status=unsuccessful"),
        ("shop.example", "/receipt/7", None),
        ("SHOP.example", "/Receipt/error", None),
        (None, None, "success"),
    ]
    rows = [(date(2014, 5, day), *page, 1) for day in (1, 2) for page in pages]
    rows.append((date(2014, 5, 1), "once.example", "/receipt", "", 1))
    schema = "udate date, domain string, path string, params string, uniqueguids int"
    suggestions_df = addresses.suggest_rules(local_frame(spark, rows, schema), [])
    assert_rows(
        suggestions_df.select("domain_like", "path_like", "params_equals", "n_rows"),
        [
            ("shop.example", "/order/%/thank-you", None, 4),
            ("shop.example", "/pay", "success", 2),
        ],
    )


def test_applied_suggestions_match_reported_hits_and_leave_no_new_suggestions(
    spark, sample_tables
):
    hits_df, rules = read_hits_and_rules(spark, sample_tables)
    suggestions_df = models.suggest_checkout_rules(spark, sample_tables)
    updated_rules = rules + read_rules(suggestions_df.withColumn("rule_id", lit(99)))
    n_new_matches = (
        match_url_rules(hits_df, updated_rules).count()
        - match_url_rules(hits_df, rules).count()
    )
    assert n_new_matches >= sum(row.n_rows for row in suggestions_df.collect()) > 0
    assert addresses.suggest_rules(hits_df, updated_rules).isEmpty()


@pytest.mark.parametrize("held_out", range(6))
def test_suggestions_recover_held_out_rule(spark, data_folder, held_out):
    hits_df, rules = read_hits_and_rules(spark, str(data_folder / "sf0.1"))
    held_out_rule = rules.pop(held_out)
    held_out_hits_df = hits_df.where(held_out_rule.matches() & ~is_matched(rules))
    suggestions_df = materialize(addresses.suggest_rules(hits_df, rules))
    suggested_rules = read_rules(suggestions_df.withColumn("rule_id", lit(99)))
    assert (
        held_out_hits_df.where(is_matched(suggested_rules)).count()
        >= 0.85 * held_out_hits_df.count()
        > 0
    )
    has_failure_keyword = lower(concat_ws(" ", "path", "params")).rlike(
        "|".join(addresses.FAILURE_KEYWORDS)
    )
    assert hits_df.where(has_failure_keyword & is_matched(suggested_rules)).isEmpty()
    assert (
        len({row.confidence for row in suggestions_df.collect()})
        > len(suggested_rules) / 2
    )
