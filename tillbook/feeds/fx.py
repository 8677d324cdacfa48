"""Parse exchange rates from stored FX API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import parsed_sql
from tillbook.functions.sql_text import case_when_sql, literal, alias_expressions
from tillbook.sources.schemas import DAY, DOUBLE, STRING, struct

FX_RATES_SCHEMA = struct(
    rate_date=DAY,
    base_currency=STRING,
    target_currency=STRING,
    exchange_rate=DOUBLE,
    source=STRING,
)

QUOTE_KEYS = ("rate_date", "base_currency")

_RESPONSE_SCHEMA = "base variant, date string, rates map<string, variant>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The JSON parser ignores content after the first value. A body is exactly one value only if wrapping
# it in brackets gives an array of length 1, and appending another element gives length 2.
_IS_SINGLE_JSON_VALUE = "json_array_length('[' || body || ']') = 1 AND json_array_length('[' || body || ',0]') = 2"

_DEDUPLICATED_RATES_SQL = """filter(map_entries(document.rates), (rate, i) ->
    NOT array_contains(slice(map_keys(document.rates), i + 2, size(document.rates)), rate.key))"""

# Reasons to reject a response, in priority order; the first match is reported.
REJECTION_RULES = {
    "REQUEST_FAILED": "status_code IS DISTINCT FROM 200",
    "UNREADABLE_BODY": f"({_IS_SINGLE_JSON_VALUE}) IS NOT TRUE",
    "NO_BASE": "base_currency IS NULL",
    "NO_VALID_DATE": "rate_date IS NULL",
    "NO_RATES": "rates IS NULL",
}


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Parse each response's date, base currency and rates, setting ``problem`` if it is invalid."""
    field_expressions = alias_expressions(
        base_currency="if(schema_of_variant(document.base) = 'STRING', string(document.base), NULL)",
        rate_date=parsed_sql("document.date", DAY),
        rates=f"map_from_entries({_DEDUPLICATED_RATES_SQL})",
    )
    rejection_sql = case_when_sql(
        (condition, literal(reason)) for reason, condition in REJECTION_RULES.items()
    )
    return (
        payloads.withColumn(
            "document", F.from_json("body", _RESPONSE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .selectExpr("*", *field_expressions)
        .selectExpr("*", f"{rejection_sql} AS problem")
        .drop("document")
    )


def get_rejected_responses(payloads: DataFrame) -> DataFrame:
    """Return the responses that fail validation, with the rejection reason."""
    rejected = parse_responses(payloads).filter("problem IS NOT NULL")
    return rejected.select("fetched_at", "status_code", "problem", "body")


def select_daily_quotes(payloads: DataFrame, source_name: str) -> DataFrame:
    """Return the rates from the earliest valid response for each date and base currency.

    Later fetches never overwrite a date's rates, since revenue may already have been converted with
    them. An empty rates map still counts as valid and yields one row with a null target currency.
    """
    is_number = "schema_of_variant(rate) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return (
        parse_responses(payloads)
        .filter("problem IS NULL")
        .groupBy(*QUOTE_KEYS)
        .agg(F.expr("min_by(rates, struct(fetched_at, body)) AS rates"))
        .selectExpr(*QUOTE_KEYS, "explode_outer(rates) AS (target_currency, rate)")
        .selectExpr(
            *QUOTE_KEYS,
            "target_currency",
            f"if({is_number}, CAST(rate AS DOUBLE), NULL) AS exchange_rate",
            f"{literal(source_name)} AS source",
        )
    )


def normalize_fx_rates(payloads: DataFrame, source_name: str) -> DataFrame:
    """Return one row per date and currency pair; non-numeric rates become null."""
    return select_daily_quotes(payloads, source_name).filter(
        "target_currency IS NOT NULL"
    )
