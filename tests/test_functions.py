"""Edge-case tests for the column functions."""

import re
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from urllib.parse import quote

import pytest
from pyspark.sql.functions import col, lit

from minutebook.functions import dates, numbers, paths, templates, text
from tests.support.compare import rows
from tests.support.files import make_df
from tests.support.records import parse_utc


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each ``expected`` key to its value."""

    def check(column_fn, expected, input_type="string"):
        input_df = make_df(spark, f"place int, value {input_type}", enumerate(expected))
        results = rows(input_df.select("place", column_fn(col("value"))))
        assert dict(zip(expected, (result for _, result in results))) == expected

    return check


def test_whole_minutes_rounds_toward_positive_infinity(check):
    cases = {0.0: 0, 0.01: 1, 60.0: 1, 60.01: 2, -0.5: 0, -70.0: -1, None: None}
    check(numbers.whole_minutes, cases, "double")


def test_minutes_cell_accepts_only_one_to_nine_ascii_digits(check):
    invalid_cases = dict.fromkeys(
        ["", " 5", "5\n", "-5", "+5", "1.0", "1234567890", "٥", None]
    )
    check(numbers.minutes_cell, {"007": 7, "999999999": 999_999_999, **invalid_cases})


def test_invalid_contract_numbers_default_to_zero(check):
    invalid_cases = dict.fromkeys(
        ["", "1.", ".5", "1.23456", "-1", "1e3", "1,000", None], 0
    )
    check(numbers.number_or_zero, {"0.125": Decimal("0.125"), **invalid_cases})
    check(numbers.whole_number_or_zero, {"12.9999": 12})


def test_round_to_cents_rounds_half_up_and_returns_null_on_overflow(check):
    cases = {"0.125": Decimal("0.13"), "-0.125": Decimal("-0.13"), "1e16": None}
    check(lambda amount: numbers.round_to_cents(amount.cast("decimal(30,4)")), cases)


def test_format_money_uses_thousands_separators_and_two_decimals(check):
    cases = {"1234.5": "1,234.50", "0": "0.00", "-0.5": "-0.50"}
    cases["12345678901234567.89"] = "12,345,678,901,234,567.89"
    check(lambda amount: numbers.format_money(amount.cast(numbers.MONEY_SUM)), cases)


def test_date_and_time_functions_use_utc(check):
    month_end = parse_utc("2024-01-31 23:59:59.999999")
    before_epoch = parse_utc("1969-12-31 23:59:59.5")
    check(
        dates.utc_date,
        {month_end: month_end.date(), before_epoch: before_epoch.date()},
        "timestamp",
    )
    check(dates.utc_month, {month_end: "2024-01", None: None}, "timestamp")
    check(
        dates.utc_wall_clock, {month_end: month_end.replace(tzinfo=None)}, "timestamp"
    )


@pytest.mark.parametrize("default_type", ["TIMESTAMP_LTZ", "TIMESTAMP_NTZ"])
def test_iso_instant_requires_time_zone(check, configure, default_type):
    configure({"spark.sql.timestampType": default_type})
    valid_cases = {
        "2024-01-31T23:30:00-01:00": datetime(2024, 2, 1, 0, 30),
        "2024-01-31T23:30+0530": datetime(2024, 1, 31, 18),
        "2024-02-01T00:00:00.5Z": datetime(2024, 2, 1, microsecond=500_000),
        "2024-01-10T10:00:00,5Z": datetime(2024, 1, 10, 10, microsecond=500_000),
        "20240110T100000Z": datetime(2024, 1, 10, 10),
    }
    invalid_inputs = [
        "2024-02-01T00:00:00",
        "2024-02-30T00:00:00Z",
        "2024",
        "now",
        "",
        None,
    ]
    check(dates.iso_instant, valid_cases | dict.fromkeys(invalid_inputs))


def test_day_in_month_clamps_to_month_end(check):
    cases = {1: date(2024, 2, 1), 29: date(2024, 2, 29), 999_999_999: date(2024, 2, 29)}
    check(lambda day: dates.day_in_month(lit(date(2024, 2, 10)), day), cases, "int")


def test_stripped_trims_only_unicode_whitespace(check):
    check(
        text.stripped,
        {"\u00a0\t a b\r\n\u3000": "a b", "\x1fa\u200b": "\x1fa\u200b", " ": ""},
    )


def test_comma_list_parsing_is_consistent_for_columns_and_settings(check):
    cases = {" a ,,\tB\n, a": ("a", "B", "a"), " , ": (), "": ()}
    check(text.comma_list, cases)
    assert {raw: text.parse_comma_list(raw) for raw in cases} == cases
    assert text.parse_comma_list("1, 2", strip=False) == ("1", " 2")


def test_only_the_outer_code_fence_is_removed(check):
    # Synthetic model responses.
    cases = {
        " ```html\n<p>a</p>\n``` ": "<p>a</p>",
        "a ``` b": "a ``` b",
        "```one line```": "```one line",
        "```": "",
        "a``````": "a```",
    }
    check(text.without_fence, cases)


def test_tenant_slug_is_first_path_segment(check):
    cases = {
        "https://h.example//Abc%20/live/": "Abc%20",
        "https://h.example:8443/abc?tab=a/b": "abc",
        "https://h.example?x=/a": "",
        "https://h.example/#/a": "",
        None: "",
    }
    check(paths.tenant_slug, cases)


def test_dated_name_inserts_date_before_last_extension(check):
    timestamp = datetime(2024, 3, 1, 6, 5, 9)
    cases = {
        "a.tar.gz": "a.tar_2024-03-01.gz",
        ".keep": "_2024-03-01.keep",
        "😀": "😀_2024-03-01",
    }
    check(lambda name: paths.dated_name(name, timestamp), cases)
    check(
        lambda name: paths.dated_name(name, timestamp, True),
        {"a.": "a_2024-03-01_06-05-09."},
    )


def test_percent_encoding_matches_urllib_quote(check):
    names = ["".join(map(chr, range(1, 128))), "Büro 😀/%2F%7E"]
    check(paths.percent_encoded, {name: quote(name) for name in names})


def test_path_parts_requires_site_drive_and_file_segments(check):
    cases = {
        "s/d/a//b/f": ("s", "d", "a//b", "f"),
        "s/d/": ("s", "d", "", ""),
        "s/d": None,
    }
    check(paths.path_parts, cases)


def test_tokens_are_substituted_literally_and_in_order(check):
    data = templates.entries(a=lit("$1\\[[b]]"), b=lit("[[a]]"), c=lit(None))
    cases = {
        "[[a]]": "$1\\[[a]]",
        "[[c]] [[A]] [[ b]]": "None [[A]] [[ b]]",
        None: None,
    }
    check(lambda template: templates.render_template(template, data), cases)
    check(
        lambda template: templates.unused_keys(template, data),
        {"[[b]] [c]": ("a", "c")},
    )


def test_token_matching_is_non_greedy_and_does_not_span_lines(check):
    samples = map("".join, product(["[[", "[", "]]", "]", "a", "\n", "\r"], repeat=5))
    cases = {
        sample: tuple(sorted(set(re.findall(r"\[\[(.*?)\]\]", sample))))
        for sample in samples
    }
    check(templates.unfilled_tokens, cases)


def test_unclosed_tokens_are_scanned_in_linear_time(check):
    check(templates.unfilled_tokens, {"[[" * 500_000 + "\n[[last]]": ("last",)})
