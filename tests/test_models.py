"""Tests for the plan, subscription, payment method, ledger and status models on hand-computed cases."""

import pytest

from tests.records import (
    make_amount,
    parse_utc,
    make_books,
    make_message,
    make_payment_method,
    paid,
    make_payment,
    pending,
    make_service_period,
    plan,
    make_refund,
    retried,
    step,
    make_subscription,
    make_user,
    values,
)
from tillbook.models.books import MODEL_TABLES
from tillbook.models.catalog import plan_catalog_regional
from tillbook.models.queries import transaction_extract
from tillbook.models.status import filter_by_scope, latest_charge


def make_campaign(key: str, name: str | None, campaign_type: str | None) -> dict:
    return make_message(
        key, "campaign", {"pricePlanId": 1, "name": name, "type": campaign_type}
    )


def test_models_match_declared_schemas(spark, tmp_path):
    books = make_books(spark, tmp_path)
    for model, table in MODEL_TABLES.items():
        assert (
            getattr(books, model).schema.simpleString() == table.schema.simpleString()
        )


def test_market_maps_to_launch_wave_and_sales_region(spark, tmp_path):
    markets = ["BELGIUM", "UNITED_STATES", "ST_LUCIA", "SINGAPORE"]
    plans = [
        *map(plan, range(4), markets),
        plan(4, marketId=None, price=None, decimals=None),
    ]
    catalog_df = plan_catalog_regional(
        make_books(spark, tmp_path, raw_price_plans=plans).plans
    )
    assert values(
        catalog_df, "price_plan_id", "launch_wave", "plan_region", "plan_price"
    ) == [
        (0, "WAVE 2", "EMEA", 9.99),
        (1, None, "AMER", 9.99),
        (2, None, "LATAM", 9.99),
        (3, None, "EMEA", 9.99),
        (4, None, "EMEA", 0.0),
    ]


def test_multiple_campaigns_do_not_duplicate_ledger_rows(spark, tmp_path):
    campaigns = [
        make_campaign("1", None, "A"),
        make_campaign("2", "a", "A"),
        make_campaign("3", "Z", None),
        make_campaign("4", "Z", "T"),
    ]
    books = make_books(
        spark,
        tmp_path,
        raw_campaigns=campaigns,
        raw_transactions=[make_payment("t", paid())],
    )
    assert books.plans.count() == 4
    assert values(books.ledger, "campaign_name", "campaign_type", "billed_amount") == [
        ("Z", "T", 9.99)
    ]


def test_subscription_provider_types_and_scope_filters(spark, tmp_path):
    iap = {"provider": "STORE", "campaignCode": "SPRING"}
    partner = {"partnerId": "x"}
    subscriptions = [
        make_subscription("a", iap=iap),
        make_subscription("b", direct={}, iap=iap, partner=partner, status="CANCELED"),
        make_subscription("c", direct=None, partner=partner, plan=404),
        make_subscription("d", direct=None),
        make_subscription("e", status="PAUSED"),
    ]
    books = make_books(spark, tmp_path, raw_subscriptions=subscriptions)
    columns = (
        "global_subscription_id",
        "provider_type",
        "campaign_code",
        "price_plan_id",
    )
    assert values(books.subscriptions, *columns) == [
        ("a", "Direct", "SPRING", 1),
        ("b", "IAP", "SPRING", 1),
        ("c", "Partner", None, None),
        ("d", None, None, 1),
        ("e", "Direct", None, 1),
    ]
    for scope, expected_ids in {
        "all": "abcde",
        "live": "abcd",
        "active": "abc",
        "retail": "ab",
    }.items():
        assert values(filter_by_scope(books.subscriptions, scope), columns[0]) == list(
            expected_ids
        )
    with pytest.raises(ValueError, match="unknown scope"):
        filter_by_scope(books.subscriptions, "dormant")


def test_payment_methods_keep_latest_message_regardless_of_event_time(spark, tmp_path):
    newer_state = {"occurred": parse_utc("2024-05-01"), "valid": {}}
    older_state = {"occurred": parse_utc("2024-01-01"), "timedOut": {}, "expired": {}}
    messages = [
        make_payment_method(
            "m1", 1, currentState=newer_state, geoLocation={"city": "Łódź"}
        ),
        make_payment_method("m1", 2, source="débit", currentState=older_state),
        make_message("m1", None, broker_offset=3),
        make_payment_method("m2", cardDetails={"cardExpiry": 1_735_689_599}),
    ]
    methods_df = make_books(
        spark, tmp_path, raw_payment_methods=messages
    ).payment_methods
    assert values(
        methods_df,
        "payment_method_id",
        "status",
        "funding_source",
        "city",
        "card_expiry",
    ) == [
        ("m1", "EXPIRED", "DÉBIT", None, None),
        ("m2", "CREATED", None, None, "2024-12"),
    ]


def test_ledger_records_partial_refund(spark, tmp_path):
    transitions = [pending(), paid(), make_refund(make_amount(500, 87))]
    books = make_books(
        spark,
        tmp_path,
        raw_transactions=[make_payment("t", *transitions, userId="payer")],
        raw_users=[make_user("u1", email="holder@example.test")],
        raw_payment_methods=[make_payment_method()],
    )
    columns = ("transition_index", "billed_amount", "tax_amount", "revenue_amount")
    assert values(books.ledger, *columns) == [
        (0, 9.99, 1.73, 8.26),
        (1, 9.99, 1.73, 8.26),
        (2, -5.0, -0.87, -4.13),
    ]
    assert set(values(books.ledger, "user_id", "email", "funding_source")) == {
        ("payer", "holder@example.test", "CREDIT")
    }
    assert values(books.refunds) == [("t", 1, -500, -5.0)]


def test_amounts_use_plan_decimals_and_round_half_away_from_zero(spark, tmp_path):
    decimals_by_plan = {0: None, 2: 2, 3: 3}
    books = make_books(
        spark,
        tmp_path,
        raw_price_plans=[
            plan(plan_id, decimals=decimals)
            for plan_id, decimals in decimals_by_plan.items()
        ],
        raw_subscriptions=[
            make_subscription(f"s{plan_id}", plan_id) for plan_id in decimals_by_plan
        ],
        raw_transactions=[
            make_payment(
                subscription_id,
                paid(),
                make_refund(),
                of=subscription_id,
                amountDetails=make_amount(1005, 4),
            )
            for subscription_id in ("s0", "s2", "s3", "unknown")
        ],
    )
    assert values(
        books.ledger, "transaction_id", "billed_amount", "string(tax_amount)"
    ) == [
        ("s0", -1005.0, "-4.0"),
        ("s0", 1005.0, "4.0"),
        ("s2", -10.05, "-0.04"),
        ("s2", 10.05, "0.04"),
        ("s3", -1.01, "0.0"),
        ("s3", 1.01, "0.0"),
        ("unknown", -1005.0, "-4.0"),
        ("unknown", 1005.0, "4.0"),
    ]


def test_invoice_end_uses_service_period_or_falls_back_to_plan_period(spark, tmp_path):
    expected_ends = {
        ("DAY", 3): "2024-02-01",
        ("WEEK", 3): "2024-02-07",
        ("MONTH", 1): "2024-02-29",
        ("MONTH", 3): "2024-04-30",
        ("MONTH", None): None,
        ("YEAR", 2): "2025-01-31",
        ("LIFETIME", 1): None,
    }
    created = "2024-01-31 23:30"
    plan_ids = range(len(expected_ends))
    payment_with_period = make_payment(
        "7",
        of="s0",
        items=[make_service_period("2024-03-01 08:00", "2024-03-05 08:00")],
    )
    books = make_books(
        spark,
        tmp_path,
        raw_price_plans=[
            plan(plan_id, period=unit, every=n)
            for plan_id, (unit, n) in enumerate(expected_ends)
        ],
        raw_subscriptions=[
            make_subscription(f"s{plan_id}", plan_id) for plan_id in plan_ids
        ],
        raw_transactions=[
            payment_with_period,
            *(
                make_payment(str(plan_id), created=created, of=f"s{plan_id}")
                for plan_id in plan_ids
            ),
        ],
    )
    invoices = values(books.ledger, "transaction_id", "invoice_start", "invoice_end")
    assert [invoice[1:] for invoice in invoices] == [
        *((parse_utc(created), parse_utc(end)) for end in expected_ends.values()),
        (parse_utc("2024-03-01 08:00"), parse_utc("2024-03-05 08:00")),
    ]


def test_is_post_launch_is_set_on_or_after_wave_launch_time(spark, tmp_path):
    transitions = [
        paid("2024-05-20 22:59:59.999999"),
        paid("2024-05-20 23:00"),
        paid("2024-06-11"),
    ]
    books = make_books(
        spark,
        tmp_path,
        raw_price_plans=[plan(1), plan(2, "POLAND")],
        raw_subscriptions=[make_subscription("s1", 1), make_subscription("s2", 2)],
        raw_transactions=[
            make_payment("first", *transitions),
            make_payment("second", *transitions, of="s2"),
        ],
    )
    flags = values(books.ledger, "transaction_id", "transition_index", "is_post_launch")
    assert [flag for *_, flag in flags] == [None, True, True, None, None, True]


def test_extract_deduplicates_same_day_retries_outside_emea(spark, tmp_path):
    transitions = [retried("2024-08-10 01:00"), retried("2024-08-10 23:00")]
    payments = [
        make_payment(region, *transitions, region=region) for region in ("AMER", "EMEA")
    ]
    extract_df = transaction_extract(
        spark, make_books(spark, tmp_path, raw_transactions=payments)
    )
    assert values(extract_df, "region", "occurred") == [
        ("AMER", parse_utc("2024-08-10")),
        ("EMEA", parse_utc("2024-08-10 01:00")),
        ("EMEA", parse_utc("2024-08-10 23:00")),
    ]


def test_latest_charge_skips_free_periods_and_breaks_ties_by_position(spark, tmp_path):
    payments = [
        make_payment("old", paid("2024-12-01"), created="2024-07-01"),
        make_payment(
            "tied", pending(), paid(), retried(None), make_refund(occurred="2024-09-01")
        ),
        make_payment(
            "free", paid(), created="2024-09-01", amountDetails=make_amount(0)
        ),
        make_payment(
            "pesos",
            step(),
            of="unknown",
            amountDetails=make_amount(4990, currency="clp"),
        ),
        make_payment("nobody's", paid(), of=None),
    ]
    books = make_books(spark, tmp_path, raw_transactions=payments)
    columns = (
        "source_reference",
        "event_id",
        "last_charge_result",
        "last_invoice_amount",
    )
    assert values(books.latest_charges, *columns) == [
        ("s1", "tied", "SUCCESSFUL", 9.99),
        ("unknown", "pesos", "CREATED", 4990.0),
    ]
    filtered_df = latest_charge(
        books.events, books.payment_methods, ["RETRYING", "CREATED"], []
    )
    assert values(filtered_df, *columns[2:]) == [("CREATED", 49.9), ("RETRYING", 9.99)]
