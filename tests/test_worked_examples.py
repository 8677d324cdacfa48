"""End-to-end query tests on small datasets with hand-computed results: matches, boundary cases and nulls."""

from datetime import date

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
    product,
    make_refund,
    retried,
    step,
    make_subscription,
    make_user,
    values,
)
from tillbook.registry import QUERIES

APP_STORE_FIELDS = {"direct": None, "iap": {"provider": "STORE"}}


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that loads raw rows and returns a function to run a named query and collect its columns."""

    def make_query_runner(**tables):
        books = make_books(spark, tmp_path, **tables)
        return lambda name, *columns: values(QUERIES[name](spark, books), *columns)

    return make_query_runner


def listed(list_name: str, *keys: str | None) -> list[tuple]:
    return [(list_name, key) for key in keys]


def test_price_change_filters_by_invoice_start(given):
    july_items = [make_service_period("2024-07-04", "2024-08-04")]
    run_query = given(
        raw_transactions=[
            make_payment(
                "twice",
                pending(),
                paid(),
                paid(),
                created="2024-07-01",
                items=july_items,
            ),
            make_payment(
                "dearer",
                paid(),
                items=july_items,
                amountDetails=make_amount(1199, 208, currency="EUR"),
            ),
            make_payment(
                "too early", paid(), items=[make_service_period("2024-07-03 23:59:59")]
            ),
            make_payment("undated", paid(), created=None),
        ]
    )
    assert run_query(
        "price_change_summary",
        "quantity",
        "total_charged",
        "total_tax",
        "total_revenue",
    ) == [(3, 31.97, 5.54, 26.43)]
    assert run_query(
        "price_change_detail", "event_id", "billed_amount", "plan_price"
    ) == [
        ("dearer", 11.99, 9.99),
        ("twice", 9.99, 9.99),
    ]


def test_funding_source_mix_counts_each_attempt_in_quarter(given):
    timestamps = [
        "2024-03-31 23:59:59",
        "2024-04-01",
        "2024-04-01",
        "2024-06-30 23:59:59",
        "2024-07-01",
        None,
    ]
    run_query = given(
        raw_payment_methods=[make_payment_method()],
        raw_transactions=[
            make_payment("a", *map(retried, timestamps), pending("2024-05-01")),
            make_payment("b", paid("2024-04-02"), paymentMethodId=None),
        ],
    )
    assert run_query(
        "funding_source_mix",
        "occurred_month",
        "funding_source",
        "billed_amount",
        "quantity",
    ) == [
        ("2024-04", None, 9.99, 1),
        ("2024-04", "CREDIT", 9.99, 2),
        ("2024-06", "CREDIT", 9.99, 1),
    ]


def test_market_transactions_and_attempts_filter_by_market_and_launch_date(given):
    transitions = [
        pending("2024-06-09 23:59:59"),
        pending("2024-06-10"),
        pending("2024-06-10 08:00"),
        pending(None),
        retried("2024-06-10 23:59:59"),
        retried("2024-06-11"),
        retried("2024-06-11 09:00"),
    ]
    run_query = given(
        raw_price_plans=[
            plan(1, "BELGIUM"),
            plan(2, "BELGIUM", productId="extra"),
            plan(3),
        ],
        raw_subscriptions=[
            make_subscription(),
            make_subscription("add-on", 2),
            make_subscription("abroad", 3),
        ],
        raw_transactions=[
            *[make_payment("a", *transitions)] * 2,
            *(
                make_payment(key, paid(), of=key)
                for key in ("add-on", "abroad", "unknown")
            ),
        ],
    )
    assert run_query("market_transactions", "event_id", "occurred_day") == [
        ("a", date(2024, 6, 10))
    ]
    assert run_query(
        "market_attempts", "transaction_id", "transition_index", "occurred"
    ) == [
        ("a", 5, parse_utc("2024-06-11")),
        ("a", 6, parse_utc("2024-06-11 09:00")),
        ("add-on", 0, parse_utc("2024-08-10 12:00")),
    ]


def test_payment_method_activity_ignores_case_but_not_whitespace(given):
    run_query = given(
        raw_payment_methods=[
            make_payment_method("m1"),
            make_payment_method("m2", source="CREDIT"),
            make_payment_method("m3", source=" credit"),
        ],
        raw_transactions=[
            make_payment(
                "a", retried("2024-01-01"), paid("2024-01-02"), pending("2024-09-01")
            ),
            make_payment(
                "b",
                make_refund(occurred="2024-03-31 23:00", event_id=None),
                paymentMethodId="m2",
            ),
            make_payment("c", paid(None), paymentMethodId="m3"),
            make_payment("d", paid("2024-02-01"), paymentMethodId="unknown"),
        ],
    )
    assert run_query(
        "payment_method_activity", "funding_source", "last_occurred_day", "quantity"
    ) == [
        (None, date(2024, 2, 1), 1),
        (" CREDIT", None, 1),
        ("CREDIT", date(2024, 3, 31), 2),
    ]


def test_authorization_rates_and_detail(given):
    run_query = given(
        raw_transactions=[
            make_payment(
                "a",
                paid("2024-04-30 23:59:59"),
                *[retried("2024-05-01")] * 2,
                paid("2024-05-31 23:00"),
            ),
            make_payment(
                "b",
                retried("2024-06-24 23:59:59"),
                *[retried("2024-06-25")] * 2,
                paid(None),
                of="unknown",
            ),
            make_payment("no provider", paid("2024-06-25"), provider=None),
        ]
    )
    assert run_query(
        "authorization_rates", "occurred_month", "successful", "failed", "auth_rate"
    ) == [
        ("05-2024", 1, 2, 33.33),
        ("06-2024", 0, 3, 0.0),
    ]
    assert run_query(
        "authorization_detail", "event_id", "occurred_day", "global_subscription_id"
    ) == [("b", date(2024, 6, 25), None)]


def test_recurring_billing_counts_payments_by_creation_hour(given):
    automated_fields = {"type": "PAYMENT_TRANSACTION_TYPE_AUTOMATED"}
    run_query = given(
        raw_transactions=[
            make_payment(
                "a",
                retried(),
                retried(),
                paid(),
                created="2024-02-27 09:00",
                **automated_fields,
            ),
            make_payment("stateless", created="2024-02-27 23:59", **automated_fields),
            make_payment(
                "too early", paid(), created="2024-02-27 08:59:59", **automated_fields
            ),
            make_payment("undated", paid(), created=None, **automated_fields),
            make_payment("by hand", paid()),
        ]
    )
    assert run_query(
        "recurring_billing_by_hour", "created_hour", "event_type", "quantity"
    ) == [
        ("09", "RETRYING", 1),
        ("09", "SUCCESSFUL", 1),
        ("23", "CREATED", 1),
    ]


def test_finds_test_users_and_unflagged_test_users(given):
    test_email = "x.QA7probe@example.test"
    run_query = given(
        raw_users=[
            *[make_user("marked", email=test_email)] * 2,
            make_user("denied", email=test_email, testUser=False),
            make_user("flagged", testUser=True),
            make_user("other case", email=test_email.lower()),
            make_user("customer", email="c@example.test"),
            make_user("silent"),
        ],
        lookup_keys=listed(
            "test_emails", test_email, test_email, None, "c@example.test"
        ),
    )
    assert run_query("test_users", "user_id") == [
        "denied",
        "flagged",
        "marked",
        "other case",
    ]
    assert run_query("unflagged_test_users", "user_id") == ["marked"]


def test_listings_include_only_live_direct_subscriptions(given):
    run_query = given(
        raw_price_plans=[plan(1), plan(2, productId="extra")],
        raw_subscriptions=[
            *[make_subscription()] * 2,
            make_subscription("add-on", 2, "CANCELED"),
            make_subscription("ended", 2, "TERMINATED"),
            make_subscription("in store", 2, **APP_STORE_FIELDS),
            make_subscription("no plan", 9),
        ],
        raw_transactions=[make_payment("a", paid())],
    )
    assert run_query("live_addons", "global_subscription_id", "last_charge_result") == [
        ("add-on", None)
    ]
    assert run_query(
        "subscriber_detail",
        "global_subscription_id",
        "product_type",
        "last_invoice_amount",
    ) == [
        ("add-on", "ADD_ON", None),
        ("no plan", None, None),
        ("s1", "MAIN", 9.99),
    ]


def test_subscriptions_flat_preserves_raw_values(given):
    terms = {
        "minimumTermEndDate": parse_utc("2025-01-01"),
        "minimunTermEndDate": parse_utc("2026-01-01"),
    }
    direct_and_iap = make_subscription(plan=9, direct=terms, iap={"provider": "STORE"})
    run_query = given(
        raw_subscriptions=[direct_and_iap, direct_and_iap, make_message("gone", None)]
    )
    columns = (
        "status",
        "price_plan_id",
        "direct_minimum_term_end_date",
        "iap_provider",
        "partner_sku",
    )
    assert run_query("subscriptions_flat", *columns) == [
        ("STATUS_ACTIVE", 9, parse_utc("2025-01-01"), "STORE", None)
    ]


def test_instalment_plan_switches_use_immediate_predecessor(given):
    predecessors = {
        "second": "s1",
        "third": "second",
        "orphan": "unknown",
        "loop": "loop",
        "first": None,
    }
    run_query = given(
        raw_price_plans=[
            plan(1, type="TYPE_RECURRING"),
            plan(2, type="TYPE_INSTALMENTS"),
        ],
        raw_subscriptions=[
            make_subscription(),
            make_subscription(
                "in store", 2, previousSubscriptionGlobalId="s1", **APP_STORE_FIELDS
            ),
            *(
                make_subscription(key, 2, previousSubscriptionGlobalId=previous_id)
                for key, previous_id in predecessors.items()
            ),
        ],
    )
    assert run_query(
        "instalment_plan_switches", "global_subscription_id", "previous_price_plan_type"
    ) == [
        ("loop", "INSTALMENTS"),
        ("orphan", None),
        ("second", "RECURRING"),
        ("third", "INSTALMENTS"),
    ]


def test_market_launch_cohort_starts_at_midnight(given):
    cases = [
        ("ACTIVE", "2024-06-11"),
        ("ACTIVE", "2024-06-11 23:00"),
        ("TERMINATED", "2024-06-12"),
        ("ACTIVE", "2024-06-10 23:59:59"),
        ("ACTIVE", None),
        ("PAUSED", "2024-06-12"),
    ]
    run_query = given(
        raw_price_plans=[plan(market="BELGIUM")],
        raw_subscriptions=[
            make_subscription(f"s{n}", status=status, startDate=parse_utc(start))
            for n, (status, start) in enumerate(cases)
        ],
    )
    assert run_query(
        "market_launch_cohort", "status", "day(start_day)", "subscription_count"
    ) == [
        ("ACTIVE", 11, 2),
        ("TERMINATED", 12, 1),
    ]


def test_product_family_activity_filters_by_plan_region(given):
    run_query = given(
        raw_products=[product(name="Big ARENA"), product("other", name=None)],
        raw_price_plans=[
            plan(1, "COSTA_RICA"),
            plan(2),
            plan(3, "COSTA_RICA", productId="other"),
        ],
        raw_campaigns=[
            make_message(key, "campaign", {"pricePlanId": 1, "name": key})
            for key in "ab"
        ],
        raw_subscriptions=[
            make_subscription(),
            make_subscription("abroad", 2, region="LATAM"),
            make_subscription("unnamed", 3),
        ],
        raw_transactions=[
            make_payment("a", paid(), make_refund(make_amount(500))),
            make_payment("b", paid(), of="abroad"),
        ],
    )
    assert run_query(
        "product_family_activity", "row_kind", "row_id", "row_state", "row_amount"
    ) == [
        ("PAYMENT", "a", "REFUNDED", -5.0),
        ("PAYMENT", "a", "SUCCESSFUL", 9.99),
        ("SUBSCRIPTION", "s1", "ACTIVE", 9.99),
    ]


def test_product_customers_and_account_activity_join_on_row_user_id(given):
    launch_time = "2024-07-25 05:00"
    run_query = given(
        raw_products=[product(name="TRIO pack")],
        raw_users=[
            make_user(email="qa7probe@example.test"),
            make_user("payer", email="p@example.test"),
        ],
        raw_subscriptions=[
            make_subscription(startDate=parse_utc(launch_time)),
            make_subscription("undated", userId="payer"),
        ],
        raw_transactions=[
            make_payment("a", pending("2024-07-25 04:59:59"), paid(launch_time)),
            make_payment("b", paid(), userId="payer"),
            make_payment("c", paid(), userId="unknown"),
        ],
        lookup_keys=listed(
            "test_emails",
            "p@example.test",
            "p@example.test",
            "QA7PROBE@example.test",
            None,
        ),
    )
    assert run_query("product_customers", "row_id", "email") == [
        ("a", "qa7probe@example.test"),
        ("b", "p@example.test"),
        ("c", None),
        ("s1", "qa7probe@example.test"),
    ]
    assert run_query("account_activity", "selection", "row_id", "transition_index") == [
        ("LISTED", "b", 0),
        ("LISTED", "undated", None),
        ("TEST_USER", "a", 1),
        ("TEST_USER", "s1", None),
    ]


def test_flat_catalog_explodes_arrays_and_tiers_preserve_raw_values(given):
    run_query = given(
        raw_products=[
            product(
                addOnIds=["a", "b"],
                capabilitiesProvided=list("xyz"),
                mainProductIds=[],
                tierType="TIER_TYPE_TOP",
            ),
            product("unsold", tierType="tier_type_top"),
            product("plain"),
            product("bare"),
            make_message("gone", None),
        ],
        raw_price_plans=[plan(1), plan(2, productId="unknown"), make_message(3, None)],
        raw_campaigns=[
            make_message(key, "campaign", {"pricePlanId": plan_id})
            for key, plan_id in zip("abc", (1, 1, 9))
        ],
    )
    assert run_query(
        "plan_catalog_flat", "record_pricePlan_id", "record_product_id"
    ) == [(1, "basic")] * 12 + [(2, None)]
    assert run_query("catalog_tiers", "tier_type") == [
        None,
        "TIER_TYPE_TOP",
        "tier_type_top",
    ]


def test_migration_queries_filter_by_replacement_plan(given):
    run_query = given(
        raw_price_plans=[
            plan(
                1,
                realm="MAIN",
                provider="web",
                internalName="LEGHB.monthly",
                decimals=3,
            ),
            plan(
                2,
                realm="main",
                provider="STORE",
                internalName="Harbor Classic",
                price=None,
            ),
            plan(3, realm="main", provider="WEB", internalName="leghb-monthly"),
        ],
        raw_subscriptions=[
            make_subscription(realm="Main"),
            make_subscription("in store", 2, "CANCELED", realm="main"),
            make_subscription("near", 3, realm="main"),
            make_subscription("ended", 1, "TERMINATED", realm="main"),
            make_subscription("no realm"),
        ],
        raw_transactions=[
            make_payment("a", pending(), paid(), of="ended", realm="main"),
            make_payment("b", realm="Main"),
            make_payment("c", of="in store", realm="main"),
        ],
    )
    assert run_query(
        "migrated_subscriptions", "global_subscription_id", "status", "plan_price"
    ) == [
        ("in store", "CANCELED", None),
        ("s1", "ACTIVE", 9.99),
    ]
    assert run_query("migrated_transactions", "transaction_id", "plan_price") == [
        ("a", 9.99)
    ]


def test_current_and_legacy_rules_differ_on_reversals(given):
    refund_request = step(refunding={"source": "SUPPORT"})
    run_query = given(
        raw_transactions=[
            make_payment(
                "a",
                paid(),
                refund_request,
                make_refund(make_amount(500, 87, currency="eur")),
            )
        ]
        * 2
    )
    assert run_query("event_rule_differences") == [
        ("EMEA", "REFUNDED", 1, 0, 0, 1, 0, 1),
        ("EMEA", "REFUNDING", 1, 1, 1, 0, 0, 1),
        ("EMEA", "SUCCESSFUL", 1, 0, 0, 0, 0, 0),
    ]


def test_reference_gaps_count_payments_including_those_with_null_id(given):
    run_query = given(
        raw_users=[make_user()],
        raw_payment_methods=[make_payment_method()],
        raw_subscriptions=[make_subscription(), make_subscription("no plan", 9)],
        raw_transactions=[
            make_payment("keyed", paid(), make_refund(), id=None),
            make_payment("b", of="no plan", userId=None),
            make_payment("c", of=None, created=None, paymentMethodId="M1"),
            make_message("gone", None),
        ],
    )
    assert run_query("ledger_reference_gaps") == [
        ("EMEA", None, 1, 1, 0, 1, 0),
        ("EMEA", "2024-08", 2, 0, 1, 0, 1),
    ]
    assert run_query(
        "transaction_ledger", "transaction_id", "event_id", "billed_amount"
    )[2:] == [
        ("keyed", "keyed", 9.99),
        ("keyed", "rf", -9.99),
    ]
    assert run_query("refund_totals", "original_transaction_id") == ["keyed"]


def test_payer_lookup_joins_on_ledger_line_user_id(given):
    run_query = given(
        raw_users=[
            make_user(email="owner@example.test"),
            make_user("payer", email=" P@example.test", testUser=False),
        ],
        raw_transactions=[
            make_payment(key, pending(), paid(), userId=key)
            for key in ("payer", "deleted", "u1")
        ],
        lookup_keys=listed("audit_users", "payer", "payer", "deleted", "U1", None),
    )
    assert run_query("payer_lookup", "user_id", "email", "test_user") == [
        ("deleted", None, None),
        ("payer", " P@example.test", False),
    ]


def test_refund_controls_on_legacy_ledger(given):
    overbilled_fields = {"amountDetails": make_amount(1100, 101)}
    run_query = given(
        raw_users=[make_user("tester", email="QA7probe@example.test")],
        raw_transactions=[
            make_payment("over", paid(), created="2024-05-20", **overbilled_fields),
            make_payment(
                "early", paid(), created="2024-05-19 23:59", **overbilled_fields
            ),
            make_payment("taxed on top", paid(), region="AMER", **overbilled_fields),
            make_payment("undated", paid(), created=None, **overbilled_fields),
            make_payment(
                "by occurrence",
                retried("2024-03-21"),
                created="2024-03-01",
                region="LATAM",
                **overbilled_fields,
            ),
            # Outside EMEA, these two same-day refunds are deduplicated into one ledger line.
            make_payment(
                "both",
                paid(reference="x"),
                make_refund(make_amount(300)),
                make_refund(make_amount(300), "2024-08-10 13:00"),
                userId="tester",
                region="APAC",
                **overbilled_fields,
            ),
            make_payment(
                "settled", paid(reference="x"), make_refund(), userId="tester"
            ),
        ],
        lookup_keys=listed("refund_references", "x", "x", None),
    )
    assert run_query(
        "extract_refund_controls",
        "control",
        "event_id",
        "total_refunded",
        "refund_amount",
    ) == [
        ("LISTED_REFERENCE", "both", -3.0, -8.0),
        ("OVERBILLED", "by occurrence", 0.0, -11.0),
        ("OVERBILLED", "over", 0.0, -11.0),
        ("TEST_ACCOUNT", "both", -3.0, -8.0),
    ]


def test_only_periods_starting_after_termination_are_refundable(given):
    terminated_at = "2024-05-01 12:00"
    later_items = [make_service_period("2024-05-01 12:00:01")]
    run_query = given(
        raw_subscriptions=[
            make_subscription(
                status="TERMINATED", terminationDate=parse_utc(terminated_at)
            ),
            make_subscription("live", terminationDate=parse_utc(terminated_at)),
            make_subscription("undated", status="TERMINATED"),
        ],
        raw_transactions=[
            make_payment(
                "a",
                paid(reference="first"),
                paid(reference="second"),
                make_refund(make_amount(400)),
                items=later_items,
            ),
            make_payment(
                "same instant", paid(), items=[make_service_period(terminated_at)]
            ),
            make_payment("returned", paid(), make_refund(), items=later_items),
            *(
                make_payment(key, paid(), of=key, items=later_items)
                for key in ("live", "undated")
            ),
        ],
        raw_catchup_transactions=[make_payment("a", paid(), id=None, items=later_items)]
        * 2,
    )
    assert run_query(
        "charges_after_termination",
        "billing_run",
        "transaction_id",
        "provider_reference",
        "refund_amount",
    ) == [
        ("CATCHUP", "a", "p", -9.99),
        ("REGULAR", "a", "first", -5.99),
    ]


def test_unpaid_service_gaps_find_days_outside_paid_periods(given):
    start_fields = {"startDate": parse_utc("2025-01-01 23:00")}
    paid_day_ranges = [(3, 6), (4, 5), (6, 8), (9, 9), (10, 12), (20, 25)]
    run_query = given(
        raw_subscriptions=[
            make_subscription(**start_fields),
            make_subscription(
                "unpaid", terminationDate=parse_utc("2025-01-04 05:00"), **start_fields
            ),
            make_subscription("undated"),
            make_subscription("in store", **start_fields, **APP_STORE_FIELDS),
        ],
        raw_transactions=[
            *(
                make_payment(
                    f"from {start}",
                    paid(),
                    items=[
                        make_service_period(f"2025-01-{start:02}", f"2025-01-{end:02}")
                    ],
                )
                for start, end in paid_day_ranges
            ),
            make_payment(
                "declined",
                retried(),
                of="unpaid",
                items=[make_service_period("2025-01-01", "2025-02-01")],
            ),
        ],
    )
    assert run_query(
        "unpaid_service_gaps",
        "global_subscription_id",
        "day(gap_start)",
        "gap_days",
        "gap_kind",
    ) == [
        ("s1", 1, 2, "LEADING"),
        ("s1", 8, 2, "INNER"),
        ("s1", 12, 3, "TRAILING"),
        ("unpaid", 1, 3, "WHOLE"),
    ]


def test_subscription_rollforward_fills_months_without_movements(given):
    def make_dated_subscription(
        key: str,
        start: str | None,
        end: str | None = None,
        plan_id: int = 1,
        previous_id: str | None = None,
    ) -> dict:
        return make_subscription(
            key,
            plan_id,
            startDate=parse_utc(start),
            terminationDate=parse_utc(end),
            previousSubscriptionGlobalId=previous_id,
        )

    run_query = given(
        raw_price_plans=[plan(1), plan(2, period="YEAR", every=2, price=1005)],
        raw_subscriptions=[
            make_dated_subscription("a", "2024-09-30 23:59", "2024-11-01"),
            make_dated_subscription("b", "2024-11-01", plan_id=2, previous_id="a"),
            make_dated_subscription("c", "2024-09-01", "2024-09-02"),
            make_dated_subscription("d", "2024-09-01", "2025-01-01"),
            make_dated_subscription("backwards", "2024-02-02", "2024-02-01"),
            make_dated_subscription("undated", None),
            make_dated_subscription("future", "2025-01-01"),
        ],
    )
    assert [row[3:] for row in run_query("subscription_rollforward")] == [
        ("2024-09", 0, 3, 0, 0, 1, 2, 239.76),
        ("2024-10", 2, 0, 0, 0, 0, 2, 239.76),
        ("2024-11", 2, 0, 1, 1, 0, 2, 124.91),
        ("2024-12", 2, 0, 0, 0, 0, 2, 124.91),
    ]
