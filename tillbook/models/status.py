"""Subscription status: plan, lifecycle dates and the outcome of the latest charge."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.sql_text import alias_expressions
from tillbook.functions.text import names, isin_optional
from tillbook.models.events import EVENT_KEY
from tillbook.models.terms import ATTEMPT_TYPES, IS_LIVE, PLAN_TERMS, STATELESS_TYPES
from tillbook.operators.joins import lookup
from tillbook.operators.ranking import latest_per_key
from tillbook.operators.reshape import project

CHARGE_TYPES = (*ATTEMPT_TYPES, "PENDING", *STATELESS_TYPES)

# Currencies whose minor and major units are the same.
ZERO_DECIMAL_CURRENCIES = ("CLP", "PYG")

SCOPES = {
    "all": "true",
    "live": IS_LIVE,
    "active": f"{IS_LIVE} AND provider_type IS NOT NULL",
    "retail": f"{IS_LIVE} AND provider_type IN ('Direct', 'IAP')",
}

SUBSCRIBER_PROFILE = (
    *names("""
        region realm origin started_with_free_trial in_free_trial subscribed_in_site
        purchase_territory status provider_type provider_name last_payment_provider
        direct_affiliate plan_market launch_wave
    """),
    *PLAN_TERMS,
)

RELATED_IDS = ("base_subscription_id", "previous_subscription_global_id", "user_id")

STATUS_COLUMNS = (
    "global_subscription_id",
    *SUBSCRIBER_PROFILE,
    *names("""
        start_date direct_affiliate_start_date next_renewal_date next_retry_date end_date
        cancellation_date card_provider funding_source last_charge_created last_charge_occurred
        last_charge_result last_charge_reason last_invoice_start last_invoice_end
        last_invoice_amount
    """),
    *RELATED_IDS,
)


def latest_charge(
    events: DataFrame,
    payment_methods: DataFrame,
    event_types: Sequence[str] = CHARGE_TYPES,
    zero_decimal_currencies: Sequence[str] = ZERO_DECIMAL_CURRENCIES,
) -> DataFrame:
    """Return the latest charge for each subscription, with its outcome, period, amount and card.

    Free periods are excluded. All events of a payment share its creation time, so ties are broken
    by event time and then event key. Duplicate events do not affect the result.
    """
    minor_per_major = F.when(
        isin_optional("upper(currency_code)", zero_decimal_currencies), 1
    ).otherwise(100)
    charge_columns = alias_expressions(
        last_charge_created="created",
        last_charge_occurred="occurred",
        last_charge_result="event_type",
        last_charge_reason="reason",
        last_payment_provider="payment_provider",
        last_invoice_start="service_start",
        last_invoice_end="service_end",
    )
    id_columns = ("source_reference", "event_id", "payment_method_id")
    charges = (
        events.filter(isin_optional("event_type", event_types))
        .filter("source_reference IS NOT NULL")
        .selectExpr(
            *id_columns,
            *charge_columns,
            *EVENT_KEY,
            "billed_minor",
            "currency_code",
            "billed_minor <> 0 AS costs",
        )
    )
    # Rank free periods last and drop them afterwards. Filtering first would make Spark evaluate
    # the amount expressions twice for every event.
    order_by = ("costs", "last_charge_created", "last_charge_occurred", *EVENT_KEY)
    latest = (
        latest_per_key(charges, ["source_reference"], order_by)
        .filter("costs")
        .withColumn("last_invoice_amount", F.col("billed_minor") / minor_per_major)
        .drop(*EVENT_KEY, "billed_minor", "currency_code", "costs")
    )

    card_columns = ("card_provider", "funding_source")
    cards = payment_methods.selectExpr("payment_method_id", *card_columns)
    return lookup(latest, cards, "payment_method_id").selectExpr(
        *latest.columns, *card_columns
    )


def subscription_status(
    subscriptions: DataFrame, latest_charges: DataFrame
) -> DataFrame:
    """Return every subscription with its latest charge and flags for the active and retail scopes."""
    # Both sides have one row per subscription, so this join cannot be skewed.
    join_condition = F.expr("global_subscription_id = source_reference")
    flags = {
        f"in_{scope}_scope": f"({SCOPES[scope]}) IS TRUE"
        for scope in ("active", "retail")
    }
    joined = subscriptions.join(latest_charges, join_condition, "left")
    return project(joined, (*STATUS_COLUMNS, *flags), **flags)


def filter_by_scope(subscriptions: DataFrame, scope: str) -> DataFrame:
    """Filter subscriptions or status rows to one of the :data:`SCOPES`."""
    if scope not in SCOPES:
        raise ValueError(f"unknown scope {scope!r}; choose from {', '.join(SCOPES)}")
    return subscriptions.filter(SCOPES[scope])
