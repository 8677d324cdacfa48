"""Test each control on violations and boundary cases, including its regional variants."""

from datetime import date, timedelta
from functools import partial

from tests.records import (
    make_amount,
    parse_utc,
    make_books,
    make_df,
    make_payment_method,
    paid,
    make_payment,
    pending,
    plan,
    product,
    make_refund,
    retried,
    step,
    make_subscription,
    make_user,
    values,
)
from tillbook.controls import (
    addons,
    charges,
    duplicates,
    queries,
    refunds_due,
    renewals,
    volumes,
)

TODAY = date(2025, 1, 15)
ID_COLUMN = "global_subscription_id"
PLANS = [plan(1), plan(2, "FRANCE"), plan(3, productId="extra"), plan(4, price=0)]


def test_duplicate_charges_require_two_payments_and_no_refund(spark, tmp_path):
    payments = [
        make_payment("a1", paid(), userId="a"),
        make_payment("a2", paid(), paid(), userId="a"),
        make_payment("b1", paid(), userId="b"),
        make_payment("b2", paid(), make_refund(make_amount(1)), userId="b"),
        make_payment("c1", paid(), paid(), userId="c"),
        make_payment("c1", paid(), paid(), userId="c"),
        make_payment("d1", paid(), userId="d"),
        make_payment("d2", paid(), userId="d", created="2024-08-11"),
        make_payment("n1", paid(), userId=None),
        make_payment("n2", paid(), userId=None),
    ]
    result_df = queries.duplicate_charges(
        spark, make_books(spark, tmp_path, raw_transactions=payments)
    )
    assert values(result_df, "user_id", "charge_count", "charged_minor") == [
        ("a", 2, 2997)
    ]


def test_duplicate_charges_support_per_wave_cutoffs_and_custom_keys(spark, tmp_path):
    books = make_books(
        spark,
        tmp_path,
        raw_price_plans=PLANS,
        raw_subscriptions=[make_subscription("s1", 1), make_subscription("s2", 2)],
        raw_transactions=[
            make_payment(sub_id + suffix, paid(), of=sub_id)
            for sub_id in ("s1", "s2")
            for suffix in "ab"
        ],
    )
    charge_day = date(2024, 8, 10)
    next_day = date(2024, 8, 11)
    for cutoffs, market in [
        ((charge_day, next_day), "SPAIN"),
        ((next_day, charge_day), "FRANCE"),
    ]:
        cutoff_by_wave = dict(zip(["default", "WAVE 2"], cutoffs))
        result_df = duplicates.duplicate_charges(
            books.ledger, books.refunds, cutoff_by_wave, ["user_id", "plan_market"]
        )
        assert values(result_df) == [("u1", market, 2, 1998, 0, 0)]


def test_duplicate_evidence_lists_each_charge_and_excludes_test_users(spark, tmp_path):
    payments = [
        make_payment("b", paid(reference="second"), amountDetails=make_amount(500)),
        make_payment("a", paid(reference="first")),
        make_payment("x", paid(), userId="tester"),
        make_payment("y", paid(), userId="tester"),
    ]
    books = make_books(spark, tmp_path, raw_transactions=payments)
    get_duplicate_lines = partial(
        duplicates.duplicate_charge_lines, books.ledger, books.refunds, None
    )
    test_users_df = make_df(spark, "user_id string", [("tester",), (None,)])
    (finding,) = duplicates.duplicate_charge_evidence(
        get_duplicate_lines(test_users_df)
    ).collect()
    assert finding.charged_amount == 14.99
    assert finding.transactions_detail == [
        ("a", "first", "SPAIN", 9.99),
        ("b", "second", "SPAIN", 5.0),
    ]

    keys = ["user_id", "billed_amount"]
    same_amount_df = duplicates.duplicate_charge_evidence(
        get_duplicate_lines(keys=keys), keys
    )
    assert values(same_amount_df, "user_id") == ["tester"]


def test_duplicate_subscriptions_count_only_live_direct_base_subscriptions(
    spark, tmp_path
):
    iap_fields = {"direct": None, "iap": {"provider": "STORE"}}
    subscriptions = [
        make_subscription("a1"),
        make_subscription("a2", status="CANCELED"),
        make_subscription("a3", 3),
        make_subscription("a4", **iap_fields),
        make_subscription("a5", status="TERMINATED"),
        make_subscription("a6", region="AMER"),
        make_subscription("b1", userId="b"),
        make_subscription("b1", userId="b"),
        make_subscription("b2", userId="b", **iap_fields),
    ]
    books = make_books(
        spark, tmp_path, raw_price_plans=PLANS, raw_subscriptions=subscriptions
    )
    result_df = queries.duplicate_subscriptions(spark, books)
    assert values(result_df, "user_id", f"subscription_details.{ID_COLUMN}") == [
        ("u1", ["a1", "a2"])
    ]
    assert values(queries.duplicate_subscription_detail(spark, books), ID_COLUMN) == [
        "a1",
        "a2",
        "a3",
        "a4",
    ]


def test_unbilled_subscriptions_apply_regional_grace_periods(spark, tmp_path):
    def make_overdue(region: str, days: int, id_suffix="", plan=2, **fields) -> dict:
        renewal_time = f"{TODAY - timedelta(days=days)} 23:59"
        return make_subscription(
            f"{region} {days}{id_suffix}",
            plan,
            region=region,
            renews=renewal_time,
            **fields,
        )

    subscriptions = [
        make_overdue("EMEA", 15),
        make_overdue("EMEA", 16),
        make_overdue("EMEA", 30, " no wave", plan=1),
        make_overdue("LATAM", 16),
        make_overdue("LATAM", 17),
        make_overdue("LATAM", 30, " retrying", nextRetryDate=parse_utc("2025-01-16")),
        make_overdue("APAC", 18),
        make_overdue("APAC", 19),
        make_overdue("AMER", 30, " free", plan=4),
        make_subscription("no date", region="AMER"),
    ]
    books = make_books(
        spark, tmp_path, raw_price_plans=PLANS, raw_subscriptions=subscriptions
    )
    assert values(queries.unbilled_subscriptions(spark, books), ID_COLUMN) == [
        "APAC 19",
        "EMEA 16",
        "LATAM 17",
    ]


def test_flags_renewal_dates_missing_or_over_one_period_ahead(spark, tmp_path):
    plans = [
        plan(1),
        plan(2, "FRANCE", "YEAR", 2),
        plan(3, every=None),
        plan(4, period="WEEK"),
    ]
    subscriptions = [
        make_subscription("on the limit", renews="2025-02-15 23:59"),
        make_subscription("a day late", renews="2025-02-16"),
        make_subscription("past", renews="2020-01-01"),
        make_subscription("no date"),
        make_subscription("two years", 2, renews="2027-01-15"),
        make_subscription("over two years", 2, renews="2027-01-16"),
        make_subscription("no frequency", 3, renews="2025-01-16"),
        make_subscription("weekly", 4),
    ]
    subscriptions_df = make_books(
        spark, tmp_path, raw_price_plans=plans, raw_subscriptions=subscriptions
    ).subscriptions
    expected = ["a day late", "no date", "no frequency", "over two years"]
    assert (
        values(renewals.renewal_date_anomalies(subscriptions_df, TODAY), ID_COLUMN)
        == expected
    )
    first_wave_df = renewals.renewal_date_anomalies(
        subscriptions_df, TODAY, True, extra_columns=["email"]
    )
    assert values(first_wave_df, ID_COLUMN, "email") == [
        (key, None) for key in expected[:3]
    ]


def test_grace_period_counts_with_and_without_today(spark, tmp_path):
    subscriptions = [
        make_subscription("a", renews="2025-01-15 23:00"),
        make_subscription("b", renews="2025-01-16"),
        make_subscription(
            "c", renews="2025-01-14", direct=None, iap={"provider": "STORE"}
        ),
        make_subscription("d", renews="2025-01-14", status="CANCELED"),
    ]
    subscriptions_df = make_books(
        spark, tmp_path, raw_subscriptions=subscriptions
    ).subscriptions
    assert values(renewals.subscriptions_in_grace(subscriptions_df, TODAY)) == [
        ("EMEA", TODAY, 1)
    ]
    retail_df = renewals.subscriptions_in_grace(
        subscriptions_df, TODAY, ["Direct", "IAP"], include_today=False
    )
    assert values(retail_df) == [("EMEA", date(2025, 1, 14), 1)]


def test_detects_one_cent_overbilling_on_net_or_gross_by_region(spark, tmp_path):
    overbilled_amount = make_amount(1000)
    taxed_amount = make_amount(1080, 81)
    payments = [
        make_payment("exact", paid()),
        make_payment("over", retried(), amountDetails=overbilled_amount),
        make_payment(
            "over but refunded",
            paid(),
            make_refund(make_amount(1)),
            amountDetails=overbilled_amount,
        ),
        make_payment(
            "over, begun earlier",
            paid(),
            amountDetails=overbilled_amount,
            created="2023-12-31 23:59",
        ),
        make_payment("tax included", paid(), amountDetails=taxed_amount),
        make_payment("tax on top", paid(), amountDetails=taxed_amount, region="AMER"),
        make_payment("unknown plan", paid(), of="unknown"),
    ]
    books = make_books(spark, tmp_path, raw_transactions=payments)
    find_overbilled = partial(
        charges.overbilled_charges, books.ledger, books.refunds, date(2024, 1, 1)
    )
    by_creation_df = find_overbilled(["AMER"])
    assert values(by_creation_df, "transaction_id") == ["over", "tax included"]
    by_occurrence_df = find_overbilled(["AMER", "EMEA"], "occurred")
    assert values(by_occurrence_df, "transaction_id") == ["over", "over, begun earlier"]


def test_instant_debit_requires_next_line_to_settle_within_one_hour(spark, tmp_path):
    def make_debit(reference: str, *transitions) -> dict:
        return make_payment(
            reference,
            *(factory(f"2024-08-{time}", reference) for factory, time in transitions),
        )

    payments = [
        make_debit(
            "59 minutes",
            (pending, "10 23:30"),
            (retried, "10 23:40"),
            (paid, "11 00:29:59"),
        ),
        make_debit("60 minutes", (pending, "10 10:00"), (paid, "10 11:00")),
        make_debit("same instant", (paid, "10 10:00"), (pending, "10 10:00")),
        make_debit(
            "second pending",
            (pending, "10 23:50"),
            (pending, "11 00:10"),
            (paid, "11 00:20"),
        ),
        make_debit("paid first", (paid, "10 10:00"), (pending, "10 10:01")),
    ]
    methods = [make_payment_method(source="ideal_recurring")]
    books = make_books(
        spark, tmp_path, raw_transactions=payments * 2, raw_payment_methods=methods
    )
    result_df = queries.instant_debit_settlements(spark, books)
    assert values(
        result_df, "provider_reference", "day(pending_day)", "day(settled_day)"
    ) == [
        ("59 minutes", 10, 11),
        ("same instant", 10, 10),
        ("second pending", 11, 11),
    ]


def test_addon_controls_check_base_subscription(spark, tmp_path):
    partner_fields = {"direct": None, "partner": {"partnerId": "x"}}
    subscriptions = [
        make_subscription("ended", status="TERMINATED"),
        make_subscription("resold", **partner_fields),
        make_subscription("orphan", 3),
        make_subscription("resold orphan", 3, **partner_fields),
        *(
            make_subscription(f"on {base_id}", 3, baseSubscriptionId=base_id)
            for base_id in ("ended", "resold", "")
        ),
    ]
    payments = [
        make_payment("half", paid(), make_refund(make_amount(500)), of="on resold"),
        make_payment("whole", paid(), make_refund(), of="on resold"),
        make_payment(
            "other base", paid(), make_refund(make_amount(500)), of="on ended"
        ),
    ]
    books = make_books(
        spark,
        tmp_path,
        raw_price_plans=PLANS,
        raw_subscriptions=subscriptions,
        raw_transactions=payments,
    )
    assert values(queries.addons_without_base(spark, books), ID_COLUMN) == [
        "orphan",
        "resold orphan",
    ]
    assert values(
        addons.addons_without_base(books.subscriptions, ["Direct"]), ID_COLUMN
    ) == ["orphan"]
    assert values(queries.addons_on_terminated_base(spark, books), "add_on_sub_id") == [
        "on ended"
    ]
    assert values(
        queries.partner_addon_partial_refunds(spark, books), "transaction_id"
    ) == ["half"]


def test_daily_volume_by_occurrence_and_by_creation(spark, tmp_path):
    payments = [
        make_payment(
            "new", paid("2024-08-11"), paid("2024-08-11 09:00"), created="2024-08-10"
        ),
        make_payment(
            "old",
            paid("2024-08-11"),
            make_refund(occurred="2024-08-12"),
            created="2024-07-01",
        ),
    ]
    ledger_df = make_books(spark, tmp_path, raw_transactions=payments).ledger
    since = date(2024, 8, 1)
    columns = ("day(occurred_day)", "event_type", "quantity")
    by_occurrence_df = volumes.daily_payment_volume(ledger_df, since, since)
    assert values(by_occurrence_df, *columns) == [
        (11, "SUCCESSFUL", 1),
        (12, "REFUNDED", 1),
    ]
    by_creation_df = volumes.daily_payment_volume(
        ledger_df, since, since, ["plan_market"], True, distinct=False
    )
    assert values(by_creation_df, *columns, "plan_market") == [
        (10, "SUCCESSFUL", 2, "SPAIN")
    ]


def test_finds_suspected_test_subscriptions_and_refunds_due(spark, tmp_path):
    books = make_books(
        spark,
        tmp_path,
        raw_products=[product(), product("old", name="Basic (LEGACY)")],
        raw_price_plans=[plan(1), plan(2, "FRANCE"), plan(3, productId="old")],
        raw_users=[
            make_user("marked", email="A.QA7probe@example.test"),
            make_user("flagged", testUser=True),
        ],
        raw_subscriptions=[
            make_subscription("marked", userId="marked"),
            make_subscription("legacy", 3, userId="marked"),
            make_subscription(
                "before its wave", 2, startDate=parse_utc("2024-06-10 23:59")
            ),
            make_subscription("after its wave", 1, startDate=parse_utc("2024-05-21")),
        ],
        raw_transactions=[
            make_payment(
                "part",
                paid(),
                paid(),
                make_refund(make_amount(110)),
                of="marked",
                userId="marked",
            ),
            make_payment("whole", paid(), make_refund(), of="marked", userId="marked"),
            make_payment("legacy", paid(), of="legacy", userId="marked"),
            make_payment("flag only", paid(), of="marked", userId="flagged"),
        ],
    )
    suspected_df = queries.suspected_test_subscriptions(spark, books)
    assert values(suspected_df, ID_COLUMN) == ["before its wave", "marked"]
    refunds_due_df = queries.refunds_due_test_accounts(spark, books)
    assert values(refunds_due_df, "email", "total_refunded", "refund_amount") == [
        ("a.qa7probe@example.test", -1.1, -8.89)
    ]


def test_refunds_by_reference_match_exactly_and_ignore_duplicates(spark, tmp_path):
    payments = [
        make_payment(reference, paid(reference=reference))
        for reference in ("a", "b", "c")
    ]
    books = make_books(spark, tmp_path, raw_transactions=payments)
    references_df = make_df(
        spark, "value string", [("a",), ("a",), ("B",), ("c ",), (None,)]
    )
    refunds_due_df = refunds_due.refunds_due_by_reference(
        books.ledger, books.refunds, references_df
    )
    assert values(refunds_due_df, "transaction_id", "refund_amount") == [("a", -9.99)]


def test_flags_refunds_and_chargebacks_exceeding_collected_amount(spark, tmp_path):
    chargeback = step(chargeback={"providerChargebackReference": "cb"})
    payments = [
        make_payment("in full", paid(), make_refund()),
        make_payment(
            "both ways", paid(), paid(), make_refund(make_amount(500)), chargeback
        ),
        make_payment("never paid", retried(), make_refund()),
    ]
    result_df = queries.over_refunded_payments(
        spark, make_books(spark, tmp_path, raw_transactions=payments * 2)
    )
    assert values(result_df, "transaction_id", "excess_minor") == [
        ("both ways", 500),
        ("never paid", 999),
    ]


def test_renewal_requires_valid_card_in_renewal_month(spark, tmp_path):
    def make_renewal(key: str, renewal_date: str, method_id: str) -> dict:
        return make_subscription(
            key,
            renews=renewal_date,
            direct={"paymentProvider": "ALDER", "paymentMethodId": method_id},
        )

    expiry = int(parse_utc("2025-01-01").timestamp())
    expiring_card = make_payment_method(
        "january", cardDetails={"cardExpiry": expiry}, currentState={"valid": {}}
    )
    books = make_books(
        spark,
        tmp_path,
        raw_payment_methods=[expiring_card, make_payment_method("new")],
        raw_subscriptions=[
            make_renewal("a", "2025-01-31", "january"),
            make_renewal("b", "2025-02-01", "january"),
            make_renewal("c", "2025-01-15", "new"),
            make_renewal("d", "2025-02-15", "unknown"),
            make_renewal("e", "2025-02-16", "unknown"),
        ],
    )
    assert values(queries.renewals_at_risk(spark, books), ID_COLUMN, "risk") == [
        ("b", "CARD_EXPIRED"),
        ("c", "METHOD_NOT_VALID"),
        ("d", "NO_PAYMENT_METHOD"),
    ]
