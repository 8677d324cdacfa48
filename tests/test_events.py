"""Test the mapping from state transitions to payment events against hand-computed results."""

import pytest

from tests.records import (
    make_amount,
    parse_utc,
    make_df,
    make_message,
    paid,
    make_payment,
    make_service_period,
    make_refund,
    step,
    values,
)
from tillbook.models.events import (
    FLAT_EVENT_COLUMNS,
    legacy_events_with_duplicates,
    payment_events,
    payment_events_flat,
    payment_events_wide,
)
from tillbook.operators.reshape import flatten_nested
from tillbook.sources.regional import union_markets

PAYMENT_REFERENCE = {"providerPaymentReference": "p"}
DISPUTE = {"providerChargebackReference": "cb"}

TYPED_STEPS = [
    ("PENDING", step(pending=PAYMENT_REFERENCE)),
    ("SUCCESSFUL", step(successful=PAYMENT_REFERENCE)),
    ("CANCELLED", step(canceled={"reason": "x"})),
    ("FAILED", step(failed={"reason": "x"})),
    ("FAILED", step(failed=PAYMENT_REFERENCE)),
    ("RETRYING", step(retrying={"nextRetry": parse_utc("2024-09-01")})),
    ("REFUNDING", step(refunding={"source": "SUPPORT"})),
    ("REFUNDED", make_refund()),
    ("REFUND FAILED", step(refundFailed={"reason": "x"})),
    ("CHARGEBACK", step(chargeback=DISPUTE)),
    ("TIMED OUT", step(timedOut={"emptyObject": ""})),
    ("REVOKED", step(revoked={"reason": "x"})),
    ("CHARGEBACK REJECTED", step(chargebackRejected=DISPUTE)),
    ("CORRECTED", step(corrected={"providerRefundReference": "r"})),
    ("CREATED", step(successful={}, chargebackRejected={"reason": "not telling"})),
    ("CREATED", None),
    ("PENDING", step(pending=PAYMENT_REFERENCE, failed={"reason": "x"})),
]


@pytest.fixture
def raw(spark):
    return lambda *messages: make_df(spark, "raw_transactions", messages)


def test_event_type_uses_first_state_with_discriminator_field(raw):
    event_types, transitions = zip(*TYPED_STEPS)
    events_df = payment_events(raw(make_payment("t", *transitions)))
    assert values(events_df, "transition_index", "event_type") == list(
        enumerate(event_types)
    )


def test_drops_duplicates_and_tombstones_but_keeps_payments_without_transitions(raw):
    duplicate = make_payment("twice", paid(), paid())
    messages = [duplicate, duplicate, make_message("gone", None), make_payment("empty")]
    events_df = payment_events(
        raw(*messages, make_payment("null", stateTransitions=None))
    )
    assert values(events_df, "transaction_id", "transition_index", "event_type") == [
        ("empty", 0, "CREATED"),
        ("null", 0, "CREATED"),
        ("twice", 0, "SUCCESSFUL"),
        ("twice", 1, "SUCCESSFUL"),
    ]


def test_refunds_and_chargebacks_have_own_id_and_reference_original_payment(raw):
    refund_request = step(
        refunding={"source": "SUPPORT", "providerRefundReference": "r"}
    )
    transitions = [
        paid(),
        refund_request,
        make_refund(),
        make_refund(event_id=None),
        step(chargeback=DISPUTE),
    ]
    events_df = payment_events(raw(make_payment("t", *transitions)))
    columns = (
        "transition_index",
        "event_id",
        "original_transaction_id",
        "refund_source",
    )
    assert values(events_df, *columns) == [
        (0, "t", None, None),
        (1, "t", "t", "SUPPORT"),
        (2, "rf", "t", None),
        (3, None, "t", None),
        (4, "cb", "t", None),
    ]


def test_amount_signs_and_fallbacks_under_current_and_legacy_rules(raw):
    partial_amount = make_amount(500, 87)
    transactions_df = raw(
        make_payment("a own", make_refund(partial_amount)),
        make_payment("b whole", make_refund()),
        make_payment("c own simple is ignored", make_refund(make_amount(simple=300))),
        make_payment("d simple", make_refund(), amountDetails=make_amount(simple=700)),
        make_payment(
            "e requested",
            step(refunding={"source": "SUPPORT", "amountDetails": partial_amount}),
        ),
        make_payment("f untaxed", paid(), amountDetails=make_amount(simple=700)),
    )
    columns = ("transaction_id", "billed_minor", "tax_minor")
    assert [row[1:] for row in values(payment_events(transactions_df), *columns)] == [
        (-500, -87),
        (-999, -173),
        (-999, -173),
        (-700, None),
        (-500, -87),
        (700, 0),
    ]
    assert [
        row[1:]
        for row in values(legacy_events_with_duplicates(transactions_df), *columns)
    ] == [
        (-500, -87),
        (-999, -173),
        (-999, -173),
        (None, 0),
        (999, 173),
        (700, 0),
    ]


def test_legacy_rules_use_reversal_currency_and_tax_details(raw):
    reversal_amount = make_amount(1, currency="SEK", rate=2500, country="se")
    transitions = [
        paid(),
        make_refund(reversal_amount),
        step(chargeback=DISPUTE | {"amountDetails": reversal_amount}),
    ]
    transitions += [make_refund(), step(chargeback=DISPUTE)]
    transactions_df = raw(
        make_payment(
            "t", *transitions, amountDetails=make_amount(9, 1, None, "EUR", 2100, "es")
        )
    )
    columns = ("transition_index", "currency_code", "tax_rate", "tax_country")
    assert values(legacy_events_with_duplicates(transactions_df), *columns) == [
        (0, "EUR", 21.0, "ES"),
        (1, "SEK", 25.0, "SE"),
        (2, "SEK", 0.25, "SE"),
        (3, "EUR", 21.0, "ES"),
        (4, "EUR", 21.0, None),
    ]
    assert set(values(payment_events(transactions_df), *columns[1:])) == {
        ("EUR", 0.21, "ES")
    }


def test_wide_events_preserve_source_amounts(raw):
    wide_df = payment_events_wide(
        raw(
            make_payment(
                "t", make_refund(make_amount(500)), make_refund(make_amount(500))
            )
        )
    )
    columns = ("original_gross_minor", "refunded_gross_minor", "refunded_tax_minor")
    assert values(wide_df, *columns) == [(999, 500, None)]


def test_flat_events_match_payment_events_with_one_row_per_item(raw):
    transitions = [transition for _, transition in TYPED_STEPS]
    transactions_df = raw(
        make_payment(
            "t",
            *transitions,
            items=[make_service_period("2024-08-01"), make_service_period("2024-09-01")]
        )
    )
    combined_df = union_markets(
        ["raw_core_emea_payments"], "transaction", lambda _: transactions_df, "core"
    )
    flat_df = payment_events_flat(flatten_nested(combined_df))

    common_columns = [
        name for name in FLAT_EVENT_COLUMNS if name not in ("tenant", "home_region")
    ]
    first_item_df = flat_df.filter(flat_df.service_start == parse_utc("2024-08-01"))
    assert values(first_item_df, *common_columns) == values(
        payment_events(transactions_df), *common_columns
    )
    assert values(flat_df, "tenant", "home_region") == [("core", "emea")] * 2 * len(
        transitions
    )
