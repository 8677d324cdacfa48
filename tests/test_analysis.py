"""Test estimates against exact results and holdout data, and exact analyses on edge cases."""

from collections import defaultdict
from statistics import mean

import pytest

from tests.comparison import run_sql
from tests.records import (
    make_amount,
    parse_utc,
    make_books,
    paid,
    make_payment,
    make_service_period,
    make_refund,
    retried,
    make_subscription,
    values,
)
from tillbook.analysis import queries
from tillbook.analysis.collection import QUANTILES
from tillbook.sql_equivalents import load_sql_equivalents

SQL = load_sql_equivalents()


@pytest.fixture(params=["sample", "hostile"])
def folder(request, data_dir, hostile_dir):
    return data_dir / "sf0.1" if request.param == "sample" else hostile_dir


def test_paying_users_are_within_five_percent(spark, folder):
    exact_by_group = {
        (row["region"], row["period_label"]): row
        for row in run_sql(SQL["paying_users_exact"], folder).to_pylist()
    }
    estimates = values(queries.paying_users_approx(spark, folder))
    assert [estimate[:2] for estimate in estimates] == sorted(exact_by_group)
    for region, period_label, charge_count, user_count in estimates:
        expected = exact_by_group[region, period_label]
        assert charge_count == expected["charge_count"]
        assert user_count == pytest.approx(expected["paying_users"], rel=0.05, abs=2)


def test_delay_quantiles_are_within_one_percent_by_rank(spark, folder):
    delays_by_group = defaultdict(list)
    for row in run_sql(SQL["settlement_delays"], folder).to_pylist():
        delays_by_group[row["payment_provider"], row["funding_source"]].append(
            row["seconds"]
        )
    groups = queries.settlement_delay_quantiles(spark, folder).collect()
    assert len(groups) == len(delays_by_group) > 0
    for group in groups:
        delays = delays_by_group[group.payment_provider, group.funding_source]
        assert (group.transaction_count, group.longest_seconds) == (
            len(delays),
            max(delays),
        )
        for column, quantile in QUANTILES.items():
            assert group[column] in delays
            assert mean(delay < group[column] for delay in delays) <= quantile + 0.01
            assert mean(delay <= group[column] for delay in delays) >= quantile - 0.01


def test_recovery_scores_generalize_to_holdout_set(spark, data_dir):
    sample_dir = data_dir / "sf0.1"
    payments = run_sql(SQL["retry_cases"], sample_dir).to_pylist()
    holdout = [row for row in payments if row["created"] >= parse_utc("2024-10-01")]
    train_labels = defaultdict(list)
    for row in payments:
        if row["created"] < parse_utc("2024-10-01") and row["recovered"] is not None:
            train_labels[row["first_reason"]].append(row["recovered"])
    rate_by_reason = {reason: mean(labels) for reason, labels in train_labels.items()}
    overall_rate = mean(label for labels in train_labels.values() for label in labels)

    scores = values(queries.retry_recovery_scores(spark, sample_dir))
    assert [score[:3] for score in scores] == sorted(
        (row["transaction_id"], row["first_reason"], row["recovered"])
        for row in holdout
    )
    labeled = [score for score in scores if score[2] is not None]
    brier_score = mean(
        (probability - recovered) ** 2 for _, _, recovered, probability in labeled
    )
    assert (
        brier_score
        < mean((overall_rate - recovered) ** 2 for _, _, recovered, _ in labeled) - 0.03
    )
    assert (
        brier_score
        < mean(
            (rate_by_reason[reason] - recovered) ** 2
            for _, reason, recovered, _ in labeled
        )
        + 0.002
    )


def test_recovery_score_defaults_to_half_without_history(spark, tmp_path):
    payments = [
        make_payment("open", retried(), created="2024-10-01"),
        make_payment(
            "recovered", retried(reason=None), retried(), paid(), created="2024-10-01"
        ),
        make_payment("never declined", paid(), created="2024-10-01"),
        make_payment("earlier, still open", retried()),
    ]
    scores_df = queries.retry_recovery_scores(
        spark, make_books(spark, tmp_path, raw_transactions=payments)
    )
    assert values(scores_df) == [
        ("open", "no_funds", None, 0.5),
        ("recovered", "no_funds", True, 0.5),
    ]


def test_lineage_handles_long_chains_missing_parents_and_cycles(spark, tmp_path):
    chain = {f"c{depth}": f"c{depth - 1}" if depth else None for depth in range(70)}
    invalid_chains = {
        "broken": "gone",
        "after": "broken",
        "self": "self",
        "x": "y",
        "y": "z",
        "z": "x",
        "in": "x",
    }
    subscriptions = [
        make_subscription(key, previousSubscriptionGlobalId=parent_id)
        for key, parent_id in (chain | invalid_chains).items()
    ]
    books = make_books(spark, tmp_path, raw_subscriptions=subscriptions)
    lineage_df = queries.subscription_lineage(spark, books).drop("root_start_date")
    assert values(lineage_df) == sorted(
        [(f"c{depth}", "FIRST", "c0", depth) for depth in range(70)]
        + [("broken", "BROKEN", "broken", 0), ("after", "BROKEN", "broken", 1)]
        + [(key, "LOOP", None, None) for key in ("self", "x", "y", "z", "in")]
    )


def test_revenue_uses_latest_valid_fx_rate_as_of_event_date(spark, tmp_path):
    def make_fx_response(day: str, rate: str) -> dict:
        body = f'{{"base": "USD", "date": "{day}", "rates": {{"EUR": {rate}}}}}'
        return {"fetched_at": parse_utc(day), "status_code": 200, "body": body}

    ten_eur = make_amount(1000, currency="eur")
    books = make_books(
        spark,
        tmp_path,
        fx_payloads=[
            make_fx_response("2024-08-02", "0.5"),
            make_fx_response("2024-08-09", "0"),
            make_fx_response("2024-08-20", "3"),
        ],
        raw_transactions=[
            make_payment("too early", paid("2024-08-01 23:59"), amountDetails=ten_eur),
            make_payment(
                "t",
                paid("2024-08-10"),
                make_refund(occurred="2024-08-20"),
                amountDetails=ten_eur,
            ),
            make_payment("no plan", paid(), of="unknown", amountDetails=ten_eur),
        ],
    )
    assert values(queries.settled_revenue_usd(spark, books)) == [
        ("EMEA", "2024-08", "EUR", 3, 1, 10.0, 16.67)
    ]


def test_revenue_is_prorated_by_day_without_rounding_loss(spark, tmp_path):
    ten_eur = make_amount(1000, currency="EUR")
    payments = [
        make_payment(
            "1, 29 and 1 days",
            paid(),
            amountDetails=ten_eur,
            items=[make_service_period("2024-01-31", "2024-03-02")],
        ),
        make_payment(
            "ends too early",
            paid(),
            amountDetails=ten_eur,
            items=[make_service_period("2024-05-31", "2024-04-01")],
        ),
        make_payment("undated", paid(), amountDetails=ten_eur, created=None),
    ]
    recognized_df = queries.revenue_recognition(
        spark, make_books(spark, tmp_path, raw_transactions=payments)
    )
    assert values(recognized_df, "service_month", "recognized_amount") == [
        (None, 10.0),
        ("2024-01", 0.32),
        ("2024-02", 9.35),
        ("2024-03", 0.33),
        ("2024-05", 10.0),
    ]
