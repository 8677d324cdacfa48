"""Ledger reports: royalties, transaction summaries and transaction details."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import exact_sum
from tillbook.functions.text import exclude_columns, names, isin_optional
from tillbook.functions.times import (
    Cutoff,
    on_or_after,
    on_or_before,
    previous_month,
    utc_day,
    utc_month,
)
from tillbook.models.events import EVENT_KEY
from tillbook.models.ledger import LEDGER_TIMESTAMP_COLUMNS
from tillbook.models.terms import AMOUNTS, ATTEMPT_TYPES, PLAN_TERMS, SETTLED_TYPES
from tillbook.operators.joins import split_duplicate_candidates
from tillbook.operators.reshape import at_day_grain

LINE_DAYS = ("created_day", "occurred_day", "invoice_start_day", "invoice_end_day")

SUMMARY_KEYS = (
    "region",
    "realm",
    *LINE_DAYS,
    *names("""
        source_type currency_code tax_country event_type payment_provider card_provider
        funding_source payment_type plan_market launch_wave
    """),
    *PLAN_TERMS,
)

DETAIL_COLUMNS = (
    *SUMMARY_KEYS,
    *names("""
        direct_affiliate user_id event_id provider_reference original_transaction_id
        previous_subscription_global_id
    """),
    *AMOUNTS,
)

PRICE_CHANGE_KEYS = exclude_columns(SUMMARY_KEYS, "created_day", "launch_wave")

ROYALTY_LINE_TYPES = {
    "SUCCESSFUL": "CHARGE",
    "REFUNDED": "REFUND",
    "CHARGEBACK": "CHARGEBACK",
}

ROYALTY_KEYS = names("""
    region realm line_type occurred_day invoice_start_day invoice_end_day currency_code country
    product_name internal_name campaign_name payment_provider plan_price tax_country
""")

FUNDING_MIX_KEYS = (
    *names("""
        region occurred_month source_type currency_code tax_country event_type payment_provider
        direct_affiliate card_provider funding_source payment_type plan_market
    """),
    *PLAN_TERMS,
    "currency_decimal_points",
    *AMOUNTS,
)


def royalties_report(ledger_df: DataFrame, as_of: date) -> DataFrame:
    """Aggregate charges, refunds and chargebacks for invoices starting in the month before ``as_of``.

    Royalties accrue in the month of service, so lines are included regardless of settlement date.
    """
    start_date, end_date = previous_month(as_of)
    royalty_lines_df = (
        ledger_df.filter(isin_optional("event_type", ROYALTY_LINE_TYPES))
        .filter(on_or_after("invoice_start", start_date))
        .filter(on_or_before("invoice_start", end_date))
        .selectExpr(
            "*", "event_type AS line_type", "replace(plan_market, '_', ' ') AS country"
        )
        .replace(ROYALTY_LINE_TYPES, subset=["line_type"])
    )
    return _aggregate_totals(
        royalty_lines_df,
        ROYALTY_KEYS,
        revenue_amount="revenue_amount",
        vat_tax_amount="tax_amount",
        total="billed_amount",
    )


def transaction_summary(
    ledger_df: DataFrame,
    since: Cutoff | None = None,
    cutoff_column: str = "created",
    event_types: Sequence[str] | None = None,
    by: Sequence[str] = SUMMARY_KEYS,
) -> DataFrame:
    """Count events and sum the charged, tax and revenue amounts, grouped by the ``by`` columns."""
    return _aggregate_totals(
        filter_lines(ledger_df, since, cutoff_column, event_types),
        by,
        total_charged="billed_amount",
        total_tax="tax_amount",
        total_revenue="revenue_amount",
    )


def transaction_detail(
    ledger_df: DataFrame,
    since: Cutoff | None,
    cutoff_column: str = "occurred",
    event_types: Sequence[str] | None = None,
    columns: Sequence[str] = DETAIL_COLUMNS,
    is_stored: bool = False,
) -> DataFrame:
    """Deduplicate ledger lines at day grain, collapsing a payment's same-day retries into one row.

    A materialized ledger (``is_stored``) is scanned several times so that only duplicate candidates are shuffled.
    """
    lines_df = at_day_grain(
        filter_lines(ledger_df, since, cutoff_column, event_types), columns
    )
    if not is_stored:
        return lines_df.distinct()
    duplicate_candidates_df, unique_df = split_duplicate_candidates(
        lines_df, *lines_df.columns
    )
    return unique_df.union(duplicate_candidates_df.distinct())


def price_change_summary(ledger_df: DataFrame, effective_from: Cutoff) -> DataFrame:
    """Aggregate successful charges for invoice periods starting on or after the price change."""
    return transaction_summary(
        ledger_df, effective_from, "invoice_start", ["SUCCESSFUL"], PRICE_CHANGE_KEYS
    )


def price_change_detail(
    ledger_df: DataFrame, effective_from: Cutoff, is_stored: bool = False
) -> DataFrame:
    """Return the individual charges in :func:`price_change_summary` for comparison with the plan price."""
    columns = (
        *PRICE_CHANGE_KEYS,
        *AMOUNTS,
        "event_id",
        "user_id",
        "global_subscription_id",
    )
    return transaction_detail(
        ledger_df, effective_from, "invoice_start", ["SUCCESSFUL"], columns, is_stored
    )


def market_transactions(
    ledger_df: DataFrame,
    market: str,
    since: Cutoff,
    event_types: Sequence[str] = (*SETTLED_TYPES, "PENDING"),
    product_type: str | None = "MAIN",
) -> DataFrame:
    """Return transaction details for a market's plans since launch; ``product_type=None`` includes all types."""
    market_df = ledger_df.filter(isin_optional("plan_market", [market]))
    if product_type:
        market_df = market_df.filter(isin_optional("product_type", [product_type]))
    return transaction_detail(market_df, since, "occurred", event_types)


def market_attempts(ledger_df: DataFrame, market: str, since: Cutoff) -> DataFrame:
    """Return all payment attempts for a market's plans since launch, with full timestamps.

    Same-day retries remain separate rows; only redelivered duplicates are dropped.
    """
    attempts_df = filter_lines(
        ledger_df.filter(isin_optional("plan_market", [market])),
        since,
        "occurred",
        ATTEMPT_TYPES,
    )
    return attempts_df.selectExpr(
        *EVENT_KEY,
        *LEDGER_TIMESTAMP_COLUMNS,
        *exclude_columns(DETAIL_COLUMNS, *LINE_DAYS),
    ).distinct()


def funding_source_mix(
    ledger_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count monthly payment attempts by funding source, card, plan and exact amount.

    Amounts are grouping keys, so a plan's instalments are reported separately from full-price payments.
    """
    return (
        filter_lines(ledger_df, start_date, "occurred", ATTEMPT_TYPES)
        .filter(on_or_before("occurred", end_date))
        .withColumn("occurred_month", utc_month("occurred"))
        .groupBy(*FUNDING_MIX_KEYS)
        .agg(F.count("event_id").alias("quantity"))
        .withColumn("occurred_month", F.date_format("occurred_month", "yyyy-MM"))
    )


def payment_method_activity(ledger_df: DataFrame) -> DataFrame:
    """Return the usage count and last-used date by region, payment method type and funding source."""
    return (
        ledger_df.filter(isin_optional("event_type", (*ATTEMPT_TYPES, "REFUNDED")))
        .withColumns(
            {
                column: F.upper(column)
                for column in ("payment_method_type", "funding_source")
            }
        )
        .groupBy("region", "payment_method_type", "funding_source")
        .agg(
            F.max(utc_day("occurred")).alias("last_occurred_day"),
            F.count("event_id").alias("quantity"),
        )
    )


def filter_lines(
    df: DataFrame,
    since: Cutoff | None,
    cutoff_column: str,
    event_types: Sequence[str] | None,
) -> DataFrame:
    """Filter events or ledger lines by inclusive start cutoff and event type; ``None`` disables either filter."""
    return df.filter(on_or_after(cutoff_column, since)).filter(
        isin_optional("event_type", event_types)
    )


def _aggregate_totals(
    df: DataFrame, by: Sequence[str], **sum_columns: str
) -> DataFrame:
    return (
        at_day_grain(df, (*by, "event_id", *AMOUNTS))
        .groupBy(*by)
        .agg(
            F.count("event_id").alias("quantity"),
            *(exact_sum(column).alias(alias) for alias, column in sum_columns.items()),
        )
    )
