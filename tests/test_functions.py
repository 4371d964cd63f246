from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat_ws, lit, parse_json, to_json

from slabhouse.functions import clock, german, numbers, text, values
from tests import support
from tests.support import day, evaluate_expression, time


def assert_expression_results(spark, expression, cases, value_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, value_type)))
        == cases
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Vienna", "Asia/Kathmandu"])
def test_timestamp_arithmetic_ignores_session_time_zone(spark, zone):
    def format_time_keys(ts):
        timestamps = (
            ts,
            clock.floor_minute(ts),
            clock.floor_hour(ts),
            clock.next_hour(ts),
        )
        hours_since_midnight = clock.hours_between(
            clock.at_hour(ts.cast("date"), lit(0)), ts
        )
        return concat_ws(" ", *map(clock.time_key, timestamps), hours_since_midnight)

    cases = {
        "2024-03-31 02:30:59": "2024-03-31:02-30 2024-03-31:02-30 2024-03-31:02-00 2024-03-31:03-00 2",
        "2024-10-27 23:00:00": "2024-10-27:23-00 2024-10-27:23-00 2024-10-27:23-00 2024-10-28:00-00 23",
        "1969-12-31 23:59:59": "1969-12-31:23-59 1969-12-31:23-59 1969-12-31:23-00 1970-01-01:00-00 23",
        None: "",
    }
    with support.settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_expression_results(spark, format_time_keys, cases, "timestamp_ntz")


def test_parse_iso_instant_accepts_format_variants_and_requires_offset(spark):
    valid_inputs = (
        "2025-02-05T07:15:00+01:00",
        "2025-02-05T07:15:00+0100",
        "2025-02-05T07:15:00+01",
        "2025-02-05T07:15+01:00",
        "2025-02-05T06:15:00.000Z",
        "20250205T004500-0530",
    )
    invalid_inputs = (
        "2025-02-05T07:15:00",
        "2025-02-05",
        "2025-02-30T07:15:00Z",
        "2025-02-05T07:15:00Z ",
        "now",
        None,
    )
    cases = dict.fromkeys(valid_inputs, time("2025-02-05 06:15")) | dict.fromkeys(
        invalid_inputs
    )
    assert_expression_results(spark, clock.parse_iso_instant, cases)


def test_parses_rfc_2822_timestamps_to_utc(spark):
    cases = {
        "Wed, 05 Feb 2025 07:15:00 +0100": time("2025-02-05 06:15"),
        "Tue, 31 Dec 2024 23:59:59 -0330": time("2025-01-01 03:29:59"),
        "Sun, 31 Mar 2024 02:30:00 GMT": time("2024-03-31 02:30"),
        "Sun, 30 Feb 2025 07:15:00 GMT": None,
        "Wed, 05 Feb 2025 24:00:00 GMT": None,
        "05 Feb 2025 07:15:00 GMT": None,
        "": None,
    }
    assert_expression_results(spark, clock.parse_mail_time, cases)


def test_parses_german_datelines(spark):
    cases = {
        "Linz, Donau, 5. März 2025": day("2025-03-05"),
        "29.  Februar\N{NO-BREAK SPACE}2024.": day("2024-02-29"),
        "29. Februar 2025": None,
        "5. märz 2025": None,
        "5.März 2025": None,
        "05.03.2025": None,
        "5. März 2025, Linz": None,
        "": None,
    }
    assert_expression_results(spark, german.parse_dateline, cases)


def test_format_hundredths_uses_decimal_comma_and_unsigned_zero(spark):
    assert_expression_results(
        spark,
        german.format_hundredths,
        {0: "0,00", -5: "-0,05", 123450: "1234,50", -100: "-1,00"},
        "bigint",
    )


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    cases = {
        2.675: 2.68,
        -2.675: -2.68,
        1.005: 1.01,
        0.125: 0.13,
        1.00499999: 1.0,
        -0.001: 0.0,
        None: None,
    }
    assert_expression_results(
        spark, lambda value: numbers.round_half_away(value, 2), cases, "double"
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    totals=st.lists(st.decimals(-1000, 1000, places=3), max_size=40),
    count=st.integers(1, 9),
)
def test_mean_in_hundredths_is_exact(spark, totals, count):
    totals = [
        *totals,
        Decimal("0.005") * count,
        Decimal("-0.005") * count,
        Decimal("0.004999999999999") * count,
    ]
    expected = [
        int((total * 100 / count).quantize(Decimal(1), ROUND_HALF_UP))
        for total in totals
    ]
    assert (
        evaluate_expression(
            spark,
            lambda t: numbers.mean_in_hundredths(t, lit(count)),
            totals,
            "decimal(33,18)",
        )
        == expected
    )


def test_uses_decimal_arithmetic_for_representable_values(spark):
    cases = {0.1: float(Fraction(3, 10)), 1e200: 1e200 * 3, 1e-15: 1e-15 * 3}
    assert_expression_results(
        spark,
        lambda value: numbers.evaluate_as_decimal(lambda x: x * 3, value),
        cases,
        "double",
    )


def test_trims_only_leading_and_trailing_whitespace(spark):
    assert_expression_results(
        spark,
        text.trimmed,
        {"\n\t a \n b\r\N{NO-BREAK SPACE}": "a \n b", "  ": "", None: None},
    )


def test_lookup_handles_large_word_list(spark):
    scores = {f"wört{number}": number for number in range(30_000)}
    cases = {word: scores.get(word) for word in (*list(scores)[::97], "wört", "", None)}
    assert_expression_results(
        spark, lambda word: text.lookup(word, scores, "int"), cases
    )


def test_parse_json_array_rejects_malformed_json_and_trailing_content(spark):
    invalid = (
        '{"a":1} x',
        '{"a":1}}',
        "[1],[2]",
        "[1]]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":',
        "",
        None,
    )
    valid = {
        ' [{"a": 1}]\n': '[{"a":1}]',
        "[]": "[]",
        '{"a": 1}': None,
        '[{"a":1,"a":2}]': '[{"a":2}]',
    }
    cases = valid | dict.fromkeys(invalid)

    def parse(body):
        return values.parse_json_array(body, "struct<a: int>")

    assert_expression_results(spark, lambda body: to_json(parse(body).content), cases)
    assert_expression_results(
        spark,
        lambda body: parse(body).isNull(),
        {body: body in invalid for body in cases},
    )


def test_json_number_returns_null_for_non_numeric_types(spark):
    cases = {"12.50": 12.5, "-3": -3.0, "1e2": 100.0} | dict.fromkeys(
        ('"12"', '"NaN"', "true", "null", "[1]")
    )
    assert_expression_results(
        spark, lambda body: values.json_number(parse_json(body)), cases
    )
