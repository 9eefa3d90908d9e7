"""Test the URL rules that classify page hits as completed purchases. All URLs are synthetic."""

from datetime import date

import pytest

from tallyport.functions.url_rules import Condition, UrlRule
from tallyport.operators import checkouts
from tallyport.operators.relational import select_layout_columns
from tallyport.runtime import local_frame
from tallyport.sources.tables import SettingTables
from tests.support import EXAMPLE_SETTINGS, assert_rows, write_files

# Maps each URL to (first matching rule ID, number of matching rules).
MATCHED_URLS = {
    (None, "/xo/view", "success"): (1, 1),
    ("mbuy.auction.example", "/xo/view", "success"): (1, 2),
    ("CHECKOUT.payments.uk.auction.example", "/ws/auctionisapi.dll", "success"): (2, 1),
    ("Pay.Auction.example", None, "success"): (4, 1),
    ("www.auction.test", "/frontend/payment/success", None): (5, 1),
    ("order2.auction.example", "/Xsparkrop/orderconfirm", ""): (6, 1),
}

UNMATCHED_URLS = [
    ("www.auction.example", "/XO/view", "success"),
    ("mbuy.auction.example", "/x", "SUCCESS"),
    ("mbuy.auction.example", "/x", None),
    ("www.pay.auction.example", "/x", "success"),
    ("payxauction.example", "/x", "success"),
    ("ORDER2.auction.example", "/_sparkrop/OrderConfirm", ""),
    ("www.auction.test.example", "/frontend/payment/success", "success"),
]


@pytest.fixture(scope="module")
def rules(spark):
    return SettingTables(spark, EXAMPLE_SETTINGS).checkout_rules


def make_hits_df(spark, urls, n_devices=1):
    rows = [(date(2014, 5, 1), *url, n_devices) for url in urls]
    schema = "udate date, domain string, path string, params string, uniqueguids int"
    return select_layout_columns(local_frame(spark, rows, schema), checkouts.HIT_LAYOUT)


def test_equality_is_case_sensitive_and_patterns_match_full_value(spark, rules):
    matches = checkouts.match_url_rules(
        make_hits_df(spark, [*MATCHED_URLS, *UNMATCHED_URLS]), rules
    ).collect()
    assert {
        (r.domain, r.path, r.params): (r.first_rule, r.n_rules) for r in matches
    } == MATCHED_URLS


def test_hit_matching_multiple_rules_is_counted_once(spark, rules):
    clean_df = checkouts.clean_checkouts(
        make_hits_df(spark, [*MATCHED_URLS, *UNMATCHED_URLS]), rules, "auction"
    )
    audience = (None, None, "CHROME", None, None)
    assert_rows(
        clean_df,
        [(date(2014, 5, 1), "auction", *audience, "", "", "", len(MATCHED_URLS), 0)],
    )


def test_backslash_in_pattern_is_literal(spark):
    rule = UrlRule(1, (Condition("path_like", "/a\\%"),))
    hits_df = make_hits_df(spark, [(None, path, None) for path in ("/A\\b", "/a%")])
    assert [
        row.path for row in checkouts.match_url_rules(hits_df, [rule]).collect()
    ] == ["/A\\b"]


def test_empty_rule_list_matches_nothing_and_unconditional_rule_matches_all(spark):
    hits_df = make_hits_df(spark, UNMATCHED_URLS)
    assert checkouts.match_url_rules(hits_df, []).isEmpty()
    assert checkouts.match_url_rules(hits_df, [UrlRule(1, ())]).count() == len(
        UNMATCHED_URLS
    )


def test_rejects_unknown_condition_column(spark, tmp_path):
    folder = write_files(
        tmp_path, {"checkout_rules.csv": "rule_id,path_equal\n1,/done"}
    )
    with pytest.raises(ValueError, match="unknown columns: path_equal"):
        list(SettingTables(spark, folder).checkout_rules)


def test_int32_overflow_in_total_raises_without_ansi_mode(spark, rules):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    with pytest.raises(Exception, match="uniqueguids doesn't fit int"):
        checkouts.clean_checkouts(
            make_hits_df(session, MATCHED_URLS, 2**30), rules, "auction"
        ).collect()
