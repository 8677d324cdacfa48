"""Rules that map a payment state transition to an event.

A rule set maps each event column to a SQL expression. Rules resolve transaction fields through a
``Fields`` function, so the same rules work on nested records and fully flattened tables.
"""

from collections.abc import Callable
from typing import NamedTuple

from tillbook.functions.sql_text import (
    any_not_null_sql,
    case_when_sql,
    coalesce_sql,
    literal,
    strip_enum_prefix_sql,
)

Fields = Callable[[str], str]
"""Resolves a dotted transaction field path to a SQL expression. Paths under ``stateTransitions``
refer to the current row's transition."""

Rules = dict[str, str]

PAYMENT_REFERENCE = "providerPaymentReference"
REFUND_REFERENCE = "providerRefundReference"
CHARGEBACK_REFERENCE = "providerChargebackReference"


class PaymentState(NamedTuple):
    """A state that a payment can transition to."""

    event_type: str
    telling: tuple[str, ...]
    """A transition is in this state if any of these fields is non-null; an empty struct does not match."""
    references: tuple[str, ...] = ()
    has_reason: bool = False


# Payment states keyed by struct name. If a transition matches several, the first listed takes precedence.
STATES = {
    "pending": PaymentState("PENDING", (PAYMENT_REFERENCE,), (PAYMENT_REFERENCE,)),
    "successful": PaymentState(
        "SUCCESSFUL", (PAYMENT_REFERENCE,), (PAYMENT_REFERENCE,)
    ),
    "canceled": PaymentState("CANCELLED", ("reason",), has_reason=True),
    "failed": PaymentState(
        "FAILED", (PAYMENT_REFERENCE, "reason"), (PAYMENT_REFERENCE,), has_reason=True
    ),
    "retrying": PaymentState("RETRYING", ("nextRetry", "reason"), has_reason=True),
    "refunding": PaymentState("REFUNDING", ("source",), (REFUND_REFERENCE,)),
    "refunded": PaymentState("REFUNDED", (REFUND_REFERENCE,), (REFUND_REFERENCE,)),
    "refundFailed": PaymentState("REFUND FAILED", ("reason",), has_reason=True),
    "chargeback": PaymentState(
        "CHARGEBACK", (CHARGEBACK_REFERENCE,), (CHARGEBACK_REFERENCE,)
    ),
    "timedOut": PaymentState("TIMED OUT", ("emptyObject",)),
    "revoked": PaymentState("REVOKED", ("reason",), has_reason=True),
    "chargebackRejected": PaymentState(
        "CHARGEBACK REJECTED",
        (CHARGEBACK_REFERENCE,),
        (CHARGEBACK_REFERENCE,),
        has_reason=True,
    ),
    "corrected": PaymentState(
        "CORRECTED",
        (PAYMENT_REFERENCE, REFUND_REFERENCE),
        (PAYMENT_REFERENCE, REFUND_REFERENCE),
    ),
}

# States that reverse a payment and may specify their own amount.
REVERSALS = ("refunding", "refunded", "chargeback")


class Amount(NamedTuple):
    """The fields of an ``amountDetails`` struct; the defaults are their relative paths."""

    currency: str = "currencyCode"
    simple: str = "simpleAmount.minorAmount"
    simple_country: str = "simpleAmount.taxationCountryCode"
    gross: str = "amountWithTax.minorAmountInclTax"
    tax: str = "amountWithTax.taxMinorAmount"
    tax_rate: str = "amountWithTax.taxRateMinorUnits"
    tax_country: str = "amountWithTax.taxationCountryCode"
    tax_document: str = "amountWithTax.taxDocumentReference"
    tax_description: str = "amountWithTax.components.description"


class Transition:
    """SQL expression builder for a state transition and its parent payment."""

    def __init__(self, fields: Fields):
        self._fields = fields

    def field(self, state: str, name: str) -> str:
        return self._fields(f"stateTransitions.{state}.{name}")

    def tells(self, state: str) -> str:
        return any_not_null_sql(
            self.field(state, name) for name in STATES[state].telling
        )

    def references(self, *states: str) -> list[str]:
        return [
            self.field(state, name)
            for state in states
            for name in STATES[state].references
        ]

    def own_amount(self, state: str) -> Amount:
        return Amount(
            *(self.field(state, f"amountDetails.{path}") for path in Amount())
        )

    def payment_amount(self) -> Amount:
        return Amount(*(self._fields(f"amountDetails.{path}") for path in Amount()))

    def if_reversed(
        self,
        states: tuple[str, ...],
        build_expr: Callable[[Amount], str],
        otherwise: str,
    ):
        """Build a CASE expression that applies ``build_expr`` to the first matching state's amount."""
        branches = [
            (self.tells(state), build_expr(self.own_amount(state))) for state in states
        ]
        return case_when_sql(branches, otherwise)


def current_rules(fields: Fields) -> Rules:
    """Return the current rules. Reversal amounts are negative, including refunds that are only requested."""
    transition = Transition(fields)
    payment = transition.payment_amount()
    return _identity_rules(fields, stateless="CREATED") | {
        "billed_minor": transition.if_reversed(
            REVERSALS,
            lambda reversal: "-"
            + coalesce_sql(reversal.gross, payment.gross, payment.simple),
            otherwise=coalesce_sql(payment.gross, payment.simple),
        ),
        "tax_minor": transition.if_reversed(
            REVERSALS,
            lambda reversal: "-" + coalesce_sql(reversal.tax, payment.tax),
            coalesce_sql(payment.tax, "0"),
        ),
        "currency_code": payment.currency,
        "tax_rate": f"{payment.tax_rate} / 10000",
        "tax_description": payment.tax_description,
        "tax_country": f"upper({payment.tax_country})",
    }


def legacy_rules(fields: Fields) -> Rules:
    """Return the legacy rules, quirks included, so that earlier reports can be reproduced.

    A requested refund is not yet a reversal. Reversals use their own currency and tax details and
    never use a simple amount. Tax rates are percentages, except a chargeback's own rate.
    """
    transition = Transition(fields)
    payment = transition.payment_amount()
    completed = ("refunded", "chargeback")
    is_refund, is_chargeback = map(transition.tells, completed)
    refund, chargeback = map(transition.own_amount, completed)
    reversal_tax_rate = case_when_sql(
        [
            (is_refund, f"{refund.tax_rate} / 100"),
            (is_chargeback, f"{chargeback.tax_rate} / 10000"),
        ]
    )
    tax_country = case_when_sql(
        [
            (is_refund, coalesce_sql(refund.tax_country, payment.tax_country)),
            (is_chargeback, chargeback.tax_country),
        ],
        otherwise=payment.tax_country,
    )
    return _identity_rules(fields, stateless="UNKNOWN") | {
        "billed_minor": transition.if_reversed(
            completed,
            lambda reversal: "-" + coalesce_sql(reversal.gross, payment.gross),
            otherwise=coalesce_sql(payment.gross, payment.simple),
        ),
        "tax_minor": transition.if_reversed(
            completed,
            lambda reversal: "-" + coalesce_sql(reversal.tax, payment.tax, "0"),
            coalesce_sql(payment.tax, "0"),
        ),
        "currency_code": transition.if_reversed(
            completed,
            lambda reversal: coalesce_sql(reversal.currency, payment.currency),
            payment.currency,
        ),
        "tax_rate": coalesce_sql(reversal_tax_rate, f"{payment.tax_rate} / 100"),
        "tax_description": transition.if_reversed(
            completed,
            lambda reversal: coalesce_sql(
                reversal.tax_description, payment.tax_description
            ),
            otherwise=payment.tax_description,
        ),
        "tax_country": f"upper({tax_country})",
    }


def audit_rules(fields: Fields) -> Rules:
    """Return rules that select every raw amount, without sign changes or fallbacks."""
    transition = Transition(fields)
    payment = transition.payment_amount()
    rules = {
        "tax_rate_minor_units": payment.tax_rate,
        "taxation_country_code": payment.tax_country,
        "tax_document_reference": payment.tax_document,
    }
    amounts = {"original": payment} | {
        state: transition.own_amount(state) for state in REVERSALS
    }
    for prefix, amount in amounts.items():
        rules[f"{prefix}_simple_minor"] = amount.simple
        rules[f"{prefix}_simple_country"] = amount.simple_country
        rules[f"{prefix}_gross_minor"] = amount.gross
        rules[f"{prefix}_tax_minor"] = amount.tax
    return rules


def _identity_rules(fields: Fields, stateless: str) -> Rules:
    """Return the shared rules for the event type, identifiers, timestamps and payment attributes."""
    transition = Transition(fields)
    payment_id = fields("id")

    def has_reference_sql(*states: str) -> str:
        return any_not_null_sql(transition.references(*states))

    event_types = [
        (transition.tells(name), literal(state.event_type))
        for name, state in STATES.items()
    ]
    reasons = [
        transition.field(name, "reason")
        for name, state in STATES.items()
        if state.has_reason
    ]
    period_path = "items.subscriptionDetails.servicePeriod"
    return {
        "transaction_id": payment_id,
        "event_type": case_when_sql(event_types, literal(stateless)),
        # Events use the payment id, except refunds and chargebacks, which have their own ids.
        "event_id": case_when_sql(
            [
                (
                    has_reference_sql("refunded"),
                    transition.field("refunded", "refundReference"),
                )
            ],
            otherwise=coalesce_sql(*transition.references("chargeback"), payment_id),
        ),
        "original_transaction_id": case_when_sql(
            [(has_reference_sql(*REVERSALS), payment_id)]
        ),
        "provider_reference": coalesce_sql(*transition.references(*STATES)),
        "reason": coalesce_sql(*reasons, transition.field("timedOut", "emptyObject")),
        "refund_source": case_when_sql(
            (has_reference_sql(state), transition.field(state, "source"))
            for state in ("refunding", "refunded")
        ),
        "occurred": fields("stateTransitions.occurred"),
        "next_retry": transition.field("retrying", "nextRetry"),
        "payment_provider": strip_enum_prefix_sql(
            fields("provider"), "PAYMENT_PROVIDER_"
        ),
        "payment_type": strip_enum_prefix_sql(
            fields("type"), "PAYMENT_TRANSACTION_TYPE_"
        ),
        "service_start": fields(f"{period_path}.startDate"),
        "service_end": fields(f"{period_path}.endDate"),
        "user_id": fields("userId"),
        "source_type": fields("source.type"),
        "source_reference": fields("source.reference"),
        "payment_method_id": fields("paymentMethodId"),
        "merchant_account": fields("merchantAccount"),
        "legacy_exporting_source": fields("legacyExportingSource"),
        "number_of_installments": fields("installmentDetails.numberOfInstallments"),
    }
