"""Test column-level rules on synthetic inputs, including deliberately malformed values."""

import json
from datetime import UTC, date, datetime
from urllib.parse import quote_plus

import pytest

from hirelake.functions import display, salary, seniority, text, times, urls
from hirelake.functions.sqltext import constant, literal, sql
from hirelake.functions.strict_json import parse_json_object, typed
from tests.support import evaluate_expression


def assert_rule_outputs(spark, rule, cases, input_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, rule("value"), cases, input_type)))
        == cases
    )


def test_salary_periods_and_amounts(spark):
    unknown = ("unknown", None, None, None)
    cases = {
        None: unknown,
        "": unknown,
        "Competitive": unknown,
        "薪資面議，保障 4 萬起": unknown,
        "月薪 42,000~58,000 元": ("monthly", 42_000, 58_000, 50_000),
        "月薪４７，０００元以上": ("monthly", 47_000, None, 47_000),
        "30000至40000以上": ("monthly", 30_000, 40_000, 35_000),
        "NT$960,000 / yr": ("yearly", 960_000, 960_000, 80_000),
        "年薪 120 萬以上": ("yearly", 120, None, 10),
        "Annual 600": ("monthly", 600, 600, 600),
        "時薪或年薪 24": ("yearly", 24, 24, 2),
        "187.5 TWD/hr": ("hourly", 187.5, 187.5, 33_000),
        "٢٠٠ per hour": ("hourly", 200, 200, 35_200),
        "65,000~45,000": ("monthly", 65_000, 45_000, 55_000),
        "45,000～65,000": ("monthly", 45_000, 45_000, 45_000),
        "2026-03 起 50,000~9": ("monthly", 2026, 3, 1014.5),
        "x - 1 2 — — 3": ("monthly", 1, 3, 2),
    }
    parsed = evaluate_expression(spark, salary.parse_salary("value"), cases)
    fields = ("salary_period", "amount_min", "amount_max", "monthly_point")
    for (raw, expected), actual in zip(cases.items(), parsed):
        assert tuple(actual[field] for field in fields) == expected
        assert (actual["raw"], actual["salary_known"]) == (raw, expected != unknown)


def test_salary_pattern(spark):
    assert_rule_outputs(
        spark,
        salary.salary_pattern,
        {"1,000.5~２，０００.": "#~#.", "1,,2": "#,,#", "": ""},
    )


def test_seniority(spark):
    years = {
        "1~3年": 3,
        "1.5年": 5,
        "１０\u3000年": 10,
        "0" * 30 + "7年": 7,
        "2147483647年": 2**31 - 1,
    }
    unparseable = dict.fromkeys((None, "兩年", "3+ years", "2147483648年 1年"))
    assert_rule_outputs(spark, seniority.seniority_years, years | unparseable)
    bands = {0: "0-2", 2: "0-2", 3: "3-5", 5: "3-5", 6: "6+", 60: "6+"}
    bands |= {61: "unknown", None: "unknown"}
    assert_rule_outputs(spark, seniority.seniority_band, bands, "int")


def test_text_normalization_handles_unicode_whitespace(spark):
    assert_rule_outputs(
        spark, text.strip, {"\u3000\xa0 a  b \x85": "a  b", "\u200ba": "\u200ba"}
    )
    assert_rule_outputs(
        spark, text.fold, {"\tBig\xa0\r\n AGENCY\u3000": "big agency", " ": ""}
    )


def test_iso_date_rejects_invalid_and_malformed_dates(spark):
    invalid = (
        "",
        "2026-2-3",
        "2026-02-30",
        "2026-02-03\n",
        "0000-01-01",
        "２０２６-02-03",
        "2026-02-03T",
    )
    assert_rule_outputs(
        spark,
        times.iso_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_timestamps_use_utc_regardless_of_session_timezone(either_spark):
    noon = datetime(2026, 3, 8, 12, tzinfo=UTC)
    valid = (
        "2026-03-08T12:00:00",
        "2026-03-08T12:00:00.0000009Z",
        "2026-03-08T20:00:00+08:00",
    )
    invalid = [
        f"2026-03-08{time}"
        for time in (" 12:00:00", "T12:00", "T24:00:00", "T12:00:00 UTC")
    ]
    assert_rule_outputs(
        either_spark,
        times.iso_timestamp,
        dict.fromkeys(valid, noon) | dict.fromkeys(invalid),
    )
    dates = {
        "1969-12-31T23:59:59.9": date(1969, 12, 31),
        "2026-02-01T00:00:00": date(2026, 2, 1),
    }
    assert_rule_outputs(
        either_spark, lambda value: times.utc_date(times.iso_timestamp(value)), dates
    )


def test_json_parser_accepts_only_well_formed_objects(spark):
    valid = (
        "{}",
        ' \n{"a": [1, {"b": "}"}]}\r\n',
        '{"a": "\\ud83c\\udf89"}',
        '{"a": 1, "a": 2}',
    )
    invalid = (
        "",
        "[]",
        "1",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    )
    parsed = evaluate_expression(
        spark, f"to_json({parse_json_object('value')})", valid + invalid
    )
    assert [json.loads(document) for document in parsed[: len(valid)]] == list(
        map(json.loads, valid)
    )
    assert parsed[len(valid) :] == [None] * len(invalid)


@pytest.mark.parametrize("allowed", ["true", "false"])
def test_duplicate_json_keys_keep_last_value_regardless_of_session_config(
    spark, allowed
):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", allowed)
    document = r"""{"a": {"b": "old"}, "x": [{"b": 1, "b": "}\":"}],
                   "a" : {"b": "no", "c": {"b": 0}, "\u0062": "{new:"}, "x": null}"""
    field_expr = typed(parse_json_object("value"), "string", "$.a.b")
    inputs = [
        document,
        document[:-1],
        f"{document} tail",
        document.replace("null", "'x'"),
    ]
    assert evaluate_expression(session, field_expr, inputs) == [
        "{new:",
        None,
        None,
        None,
    ]


def test_display_formats(spark):
    amounts = {61_250.99: "NT$61,250", 0.5: "NT$0", 1e20: f"NT${10**20:,}", None: None}
    assert_rule_outputs(spark, display.money, amounts, "double")
    changes = (0.0, -0.2, 0.5, 1.5, 2.5, -22.5, 1234.6)
    assert_rule_outputs(
        spark, display.signed_percent, {v: f"{v:+.0f}%" for v in changes}, "double"
    )


def test_query_values_are_form_urlencoded(spark):
    keywords = ("".join(map(chr, range(32, 127))), "維運 %7E 🎉")
    assert_rule_outputs(
        spark, urls.query_value, {keyword: quote_plus(keyword) for keyword in keywords}
    )


def test_sql_literals_round_trip_special_characters(spark):
    special_chars = "it's \\' \\% ${env:HOME} $rows {rows} -- \n \\u0041 🎉"
    statement = f"SELECT {literal(special_chars)}, {constant([special_chars], 'array<string>')} FROM $rows"
    assert tuple(sql(statement, rows=spark.range(1)).first()) == (
        special_chars,
        [special_chars],
    )
