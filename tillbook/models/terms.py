"""Event types, SQL predicates and column groups shared by models, controls and reports."""

ATTEMPT_TYPES = ("SUCCESSFUL", "FAILED", "RETRYING")
"""Charge attempts that received a response from the payment provider."""

REVERSAL_TYPES = ("REFUNDED", "CHARGEBACK")
"""Events that returned funds to the customer."""

SETTLED_TYPES = ("SUCCESSFUL", *REVERSAL_TYPES)
"""Events that transferred funds. Other events also have amounts, but those are not revenue."""

STATELESS_TYPES = ("CREATED", "UNKNOWN")
"""The current and legacy types for an event without a state."""

IS_LIVE = "status IN ('ACTIVE', 'CANCELED')"
"""A cancelled subscription remains live until the end of its paid period."""

IS_DIRECT = "provider_type = 'Direct'"
"""Billed by the service itself, not by an app store or a partner."""

IS_MAIN = "product_type = 'MAIN'"
IS_ADD_ON = "product_type = 'ADD_ON'"

AMOUNTS = ("billed_amount", "tax_amount", "revenue_amount")

PLAN_TERMS = (
    "product_type",
    "product_name",
    "tier_type",
    "campaign_name",
    "internal_name",
    "price_plan_type",
    "payment_period",
    "period_frequency",
    "plan_price",
    "plan_currency",
)
"""Product and pricing columns included in nearly every report."""
