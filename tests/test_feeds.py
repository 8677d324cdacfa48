"""Test parsing of reports and FX rate responses. Malformed files and payloads are synthetic."""

from datetime import date

from tests.records import parse_utc, make_df, values
from tillbook.feeds.fx import normalize_fx_rates, get_rejected_responses
from tillbook.sources.schemas import struct


def make_report_files_df(spark, files: dict[str, str]):
    return make_df(
        spark,
        "store_report_files",
        [(name, parse_utc("2024-01-01"), content) for name, content in files.items()],
    )


def make_fx_response_body(rates: str, day: str = "2024-01-01") -> str:
    return f'{{"base": "USD", "date": "{day}", "rates": {rates}, "notice": []}}'


def test_keeps_earliest_valid_response_per_day_and_nulls_non_numeric_rates(spark):
    responses = [
        (parse_utc("2024-01-01 08:00"), 500, make_fx_response_body('{"EUR": 7}')),
        (
            parse_utc("2024-01-01 09:00"),
            200,
            make_fx_response_body(
                '{"EUR": 0.91, "CLP": 9e2, "SEK": "10", "PYG": null}'
            ),
        ),
        (parse_utc("2024-01-01 09:00"), 200, make_fx_response_body('{"EUR": 0.92}')),
        (parse_utc("2024-01-01 10:00"), 200, make_fx_response_body('{"BRL": 5}')),
    ]
    rates_df = normalize_fx_rates(make_df(spark, "fx_payloads", responses), "feed")
    assert values(rates_df, "target_currency", "exchange_rate") == [
        ("CLP", 900.0),
        ("EUR", 0.91),
        ("PYG", None),
        ("SEK", None),
    ]


def test_parses_response_with_duplicate_json_keys(spark):
    body = (
        make_fx_response_body('{"EUR": 1, "SEK": 10, "EUR": 2}')[:-1]
        + ', "notice": {"a": 1, "a": 2}}'
    )
    rates_df = normalize_fx_rates(
        make_df(spark, "fx_payloads", [(parse_utc("2024-01-01"), 200, body)]), "feed"
    )
    assert values(rates_df, "target_currency", "exchange_rate") == [
        ("EUR", 2.0),
        ("SEK", 10.0),
    ]


def test_rejected_responses_include_reason(spark):
    cases = [
        ("REQUEST_FAILED", 429, make_fx_response_body("{}")),
        ("UNREADABLE_BODY", 200, None),
        ("UNREADABLE_BODY", 200, make_fx_response_body("{}")[:-1]),
        ("UNREADABLE_BODY", 200, make_fx_response_body("{}") + "] and more"),
        ("UNREADABLE_BODY", 200, make_fx_response_body("{}") + ',"end"'),
        ("UNREADABLE_BODY", 200, make_fx_response_body("{}") + ",0]"),
        ("UNREADABLE_BODY", 200, ""),
        ("NO_BASE", 200, "[]"),
        ("NO_BASE", 200, f"[{make_fx_response_body('{}')}]"),
        (
            "NO_BASE",
            200,
            make_fx_response_body("{}").replace('"USD"', '{"code": "USD"}'),
        ),
        ("NO_VALID_DATE", 200, make_fx_response_body("{}", "2024-02-30")),
        ("NO_VALID_DATE", 200, make_fx_response_body("{}", "2024-02-3 ")),
        ("NO_RATES", 200, make_fx_response_body("[1]")),
    ]
    responses_df = make_df(
        spark,
        "fx_payloads",
        [(parse_utc("2024-01-01"), *response) for _, *response in cases],
    )
    rejected = values(
        get_rejected_responses(responses_df), "problem", "status_code", "body"
    )
    assert set(rejected) == set(cases)
