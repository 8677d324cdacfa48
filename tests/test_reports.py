"""Tests for reports: hand-computed cases and reconciliation of totals."""

from datetime import date

from tests.records import (
    make_amount,
    make_attempt,
    make_books,
    make_df,
    paid,
    make_payment,
    pending,
    make_service_period,
    plan,
    make_refund,
    retried,
    make_subscription,
    values,
)
from tillbook.functions.money import exact_sum
from tillbook.models.attempts import attempt_log
from tillbook.models.books import open_books
from tillbook.reports import (
    activity,
    authorization,
    failures,
    subscribers,
    transactions,
)


def test_royalties_report_filters_by_service_month(spark, tmp_path):
    transitions = [pending(), paid(), make_refund(make_amount(500, 87))]
    payments = [
        make_payment("first instant", *transitions, created="2024-12-01"),
        make_payment(
            "last instant",
            paid(),
            items=[make_service_period("2024-12-31 23:59:59.999999")],
        ),
        make_payment(
            "next month",
            paid(),
            created="2024-12-15",
            items=[make_service_period("2025-01-01")],
        ),
    ]
    plans = [plan(market="COSTA_RICA")]
    ledger_df = make_books(
        spark, tmp_path, raw_transactions=payments, raw_price_plans=plans
    ).ledger
    report_df = transactions.royalties_report(ledger_df, date(2025, 1, 31))
    columns = (
        "day(invoice_start_day)",
        "line_type",
        "country",
        "revenue_amount",
        "total",
    )
    assert values(report_df, *columns) == [
        (1, "CHARGE", "COSTA RICA", 8.26, 9.99),
        (1, "REFUND", "COSTA RICA", -4.13, -5.0),
        (31, "CHARGE", "COSTA RICA", 8.26, 9.99),
    ]


def test_summary_totals_reconcile_with_ledger(spark, data_dir):
    ledger_df = open_books(spark, data_dir / "sf0.001").ledger
    summary_df = transactions.transaction_summary(ledger_df)
    assert values(
        summary_df.agg(exact_sum("total_charged"), exact_sum("total_tax"))
    ) == values(ledger_df.agg(exact_sum("billed_amount"), exact_sum("tax_amount")))


def test_summary_counts_all_retries_and_detail_deduplicates_same_day_retries(
    spark, tmp_path
):
    transitions = [
        retried("2024-08-10 01:00"),
        retried("2024-08-10 02:00"),
        retried(),
        paid("2024-08-11"),
    ]
    payments = [make_payment("t", *transitions, amountDetails=make_amount(10))]
    ledger_df = make_books(spark, tmp_path, raw_transactions=payments).ledger
    summary_df = transactions.transaction_summary(
        ledger_df, event_types=["RETRYING"], by=["region"]
    )
    assert values(summary_df) == [("EMEA", 3, 0.3, 0.0, 0.3)]
    detail_df = transactions.transaction_detail(ledger_df, date(2024, 8, 10), "created")
    assert values(detail_df, "event_type") == ["RETRYING", "SUCCESSFUL"]

    keys_df = make_df(spark, "key string", [("u1",), ("u1",)])
    matched_df = activity.lookup_transactions(
        ledger_df, keys_df, "user_id", date(2024, 8, 11), "occurred"
    )
    assert values(matched_df, "transition_index") == [3]


def test_subscriber_summary_supports_live_and_all_scopes(spark, tmp_path):
    subscriptions = [
        make_subscription("a"),
        make_subscription("b"),
        make_subscription("c", status="TERMINATED"),
    ]
    status_df = make_books(spark, tmp_path, raw_subscriptions=subscriptions).status
    assert values(subscribers.subscriber_summary(status_df), "subscription_count") == [
        2
    ]
    full_summary_df = subscribers.subscriber_summary(status_df, "all", ["status"])
    assert values(full_summary_df) == [("ACTIVE", 2), ("TERMINATED", 1)]


def test_overall_authorization_rate_is_weighted_by_attempt_count(spark, tmp_path):
    payments = [
        make_payment("on the rollout day", retried("2024-08-09 23:59")),
        make_payment("a", *[retried()] * 31, paid()),
        make_payment("b", paid("2024-08-11")),
    ]
    events_df = make_books(spark, tmp_path, raw_transactions=payments).events
    rates_df = authorization.provider_authorization_rates(
        events_df, "ALDER", date(2024, 8, 9)
    )
    assert values(rates_df, "grain", "attempt_count", "auth_rate") == [
        ("ALL", 33, 6.06),
        ("DAY", 1, 100.0),
        ("DAY", 32, 3.13),
    ]


def test_attempt_number_counts_successes_by_invoice_but_not_by_period(spark):
    attempts = [
        make_attempt("2024-08-01", failedRetryably="no_funds", failedTerminally="also"),
        make_attempt("2024-08-02", failedTerminally=None),
        make_attempt("2024-08-03", exhaustedRetries="gave_up"),
        make_attempt("2024-08-01", user_id=None, failedTerminally="closed"),
    ]
    attempt_log_df = attempt_log(make_df(spark, "payment_attempts", attempts))
    columns = ("user_id", "attempt_number", "event_type", "failure_reason")
    assert values(failures.failed_attempts_by_invoice(attempt_log_df), *columns) == [
        (None, 1, "FAILED", "closed"),
        ("u1", 1, "RETRYING", "no_funds"),
        ("u1", 3, "FAILED", "gave_up"),
    ]
    assert values(
        failures.failed_attempts_by_period(attempt_log_df, date(2024, 8, 1), "u1"),
        *columns
    ) == [
        ("u1", 1, "SOFT_FAILURE", "no_funds"),
        ("u1", 2, "HARD_FAILURE", "gave_up"),
    ]
