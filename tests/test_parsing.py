"""Tests for parsing lines into typed rows or rejects. The malformed lines are synthetic."""

from datetime import date

import pytest
from pyspark.sql import Observation

from tallyport.layout import Dataset, Field
from tallyport.operators.parsing import ParsedLines
from tallyport.runtime import local_frame
from tallyport.settings import TextFormat
from tallyport.sources.bucket import LINE_SCHEMA
from tests.support import assert_rows, physical_plan

LAYOUT = (
    Field("udate", "date"),
    Field("countrycode", "varchar(5)"),
    Field("pageviews", "int"),
)

VALID_LINES = {
    "2024-02-29|US|3": (date(2024, 2, 29), "US", 3),
    "||": (None, "", None),
    r"\N|\N|\N": (None, None, None),
    '2024-01-01|"a,\\ |+007': (date(2024, 1, 1), '"a,\\ ', 7),
    "2024-01-01|😀😀😀😀😀|-2147483648": (date(2024, 1, 1), "😀" * 5, -(2**31)),
}

INVALID_LINES = {
    "": ("field_count", None),
    "2024-01-01|US": ("field_count", None),
    "2024-01-01|US|3|": ("field_count", None),
    "2023-02-29|TOOLONG|x": ("date", "udate"),
    "2024-01-01|US    |3": ("length", "countrycode"),
    **{
        f"{day}|US|3": ("date", "udate")
        for day in (
            "2024",
            "2024-3-7",
            "2024-01-01 ",
            "2024-01-01T",
            "0000-01-01",
            "+024-01-01",
        )
    },
    **{
        f"2024-01-01|US|{number}": ("int", "pageviews")
        for number in (
            " 7",
            "7 ",
            "7\t",
            "12.5",
            "12.",
            "1e3",
            "+",
            "--1",
            "٧",
            "2147483648",
        )
    },
}


def parse(spark, lines, layout=LAYOUT, **options):
    rows = [("batch/a/b/d/f", line_no, line) for line_no, line in enumerate(lines)]
    dataset = Dataset("batch", "a$b", ("batch/a/b/",), layout)
    return ParsedLines(local_frame(spark, rows, LINE_SCHEMA), dataset, **options)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_splits_lines_into_valid_rows_and_rejects(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    parsed = parse(session, [*VALID_LINES, *INVALID_LINES])
    assert_rows(parsed.rows(), VALID_LINES.values())
    assert {
        r.line: (r.reason, r.column_name) for r in parsed.rejects().collect()
    } == INVALID_LINES


def test_observes_line_counts_in_same_pass_as_parsing(spark):
    observation = Observation()
    parse(spark, [*VALID_LINES, *INVALID_LINES]).rows(observation).collect()
    assert (observation.get["n_lines"], observation.get["n_invalid"]) == (
        len(VALID_LINES | INVALID_LINES),
        len(INVALID_LINES),
    )


@pytest.mark.parametrize("names", [("udate", ""), ("city", "CITY")])
def test_invalid_layout_rejects_all_lines(spark, names):
    parsed = parse(spark, ["a|b"], tuple(Field(name, "varchar(9)") for name in names))
    assert parsed.rows().isEmpty()
    assert [row.reason for row in parsed.rejects().collect()] == ["layout"]


def test_quoted_fields_can_contain_delimiter(spark):
    lines = ['2024-01-01,"a,""b",1', '"2024-01-02",NULL,', '2024-01-03,"a,b,1']
    parsed = parse(spark, lines, text_format=TextFormat(",", "NULL", '"'))
    assert_rows(
        parsed.rows(), [(date(2024, 1, 1), 'a,"b', 1), (date(2024, 1, 2), None, None)]
    )


def test_quoted_null_marker_is_literal_and_malformed_quotes_are_rejected(spark):
    valid = {
        r'|"\N"|': r"\N",
        r"|\N|": None,
        '""|""|""': "",
        '| "a"|': ' "a"',
        '|""""|': '"',
    }
    invalid = {
        '|"a|': "quoting",
        '|"a"b|': "quoting",
        '|"""|': "quoting",
        '"|"': "field_count",
    }
    invalid |= {r'||"\N"': "int", '|"a|b|c|"|': "length", '""|' * 50_000: "field_count"}
    parsed = parse(spark, [*valid, *invalid], text_format=TextFormat(quote='"'))
    assert_rows(parsed.rows(), [(None, text, None) for text in valid.values()])
    assert {row.line: row.reason for row in parsed.rejects().collect()} == invalid


def test_field_length_can_be_measured_in_bytes(spark):
    parsed = parse(spark, ["|ÄÖx|", "|ÄÖÜ|"], text_format=TextFormat(count_bytes=True))
    assert_rows(parsed.rows(), [(None, "ÄÖx", None)])


def test_splits_each_line_once_without_shuffle(spark):
    plan = physical_plan(parse(spark, VALID_LINES).rows())
    assert "Exchange" not in plan
    assert plan.lower().count("split") == 1
