"""The signed payment ledger, and the refund totals that several controls share."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import exact_sum, major_units_sql
from tillbook.functions.sql_text import case_when_sql, coalesce_sql, literal
from tillbook.functions.text import exclude_columns, names, isin_optional
from tillbook.functions.times import (
    WaveCutoff,
    midnight_sql,
    utc_day_sql,
    utc_midnight,
    wave_cutoff_sql,
)
from tillbook.models.events import (
    EVENT_COLUMNS,
    deduplicate_events,
    payments_to_events,
    flat_field,
)
from tillbook.models.schemas import LEDGER, SUBSCRIPTIONS
from tillbook.models.terms import AMOUNTS, PLAN_TERMS, REVERSAL_TYPES
from tillbook.operators.bundles import BUCKET_COLUMN, bucket_and_deduplicate
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import project

PAYMENT_METHOD_LOOKUP_COLUMNS = (
    "payment_method_type",
    "card_provider",
    "funding_source",
)
SUBSCRIPTION_LOOKUP_COLUMNS = tuple(
    name
    for name in exclude_columns(LEDGER.names, *EVENT_COLUMNS)
    if name in SUBSCRIPTIONS.names
)
LOOKUP_COLUMNS = (
    *PAYMENT_METHOD_LOOKUP_COLUMNS,
    *SUBSCRIPTION_LOOKUP_COLUMNS,
    "subscription_status",
)

# The fields in which a delivered payment names its subscription and its payment method.
ACCOUNT_KEY = (flat_field("source.reference"), flat_field("paymentMethodId"))

LEDGER_TIMESTAMP_COLUMNS = ("created", "occurred", "invoice_start", "invoice_end")

EXTRACT_COLUMNS = (
    "region",
    "realm",
    *LEDGER_TIMESTAMP_COLUMNS,
    *names(
        "source_type currency_code tax_country event_type payment_provider direct_affiliate"
    ),
    *PAYMENT_METHOD_LOOKUP_COLUMNS,
    "payment_type",
    "plan_market",
    "launch_wave",
    *PLAN_TERMS,
    *names("""
        currency_decimal_points global_subscription_id base_subscription_id
        previous_subscription_global_id user_id event_id original_transaction_id
        provider_reference merchant_account
    """),
    *AMOUNTS,
)

# The months and days that a payment lasts if it names no service period. Only monthly plans use
# their frequency here.
PERIOD_LENGTHS = {
    "DAY": ("0", "1"),
    "WEEK": ("0", "7"),
    "MONTH": ("period_frequency", "0"),
    "YEAR": ("12", "0"),
}


def transaction_ledger(
    events: DataFrame,
    subscriptions: DataFrame,
    payment_methods: DataFrame,
    launches: Mapping[str, WaveCutoff],
    bundles: DataFrame | None = None,
) -> DataFrame:
    """Exactly one line per event, with its subscription, plan, payment method and invoice period.

    Amounts are in major units by the plan's number of decimals. A line whose plan is unknown has a
    null ``price_plan_id`` and keeps minor units. ``is_post_launch`` is true from the region's entry
    in ``launches`` on, and null before.

    A reader pays only for the columns it uses: lookups that add none of them leave the plan. For
    :func:`bundled_events`, the lookups are made once for each of their ``bundles``, and no event is moved.
    """
    if bundles is None:
        return _build_ledger_lines(
            _join_dimensions(events, subscriptions, payment_methods), launches
        )
    details = _join_dimensions(
        bundles, subscriptions, payment_methods, *ACCOUNT_KEY
    ).select(BUCKET_COLUMN, *LOOKUP_COLUMNS)
    return _build_ledger_lines(lookup(events, details, BUCKET_COLUMN), launches)


def bucket_events(
    payments: DataFrame, accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Each event of the delivered payments once, and the bundles in which they have passed their only shuffle.

    ``accounts`` holds the payments' ``key_sizes`` by :data:`ACCOUNT`.
    """
    payments, bundles = bucket_and_deduplicate(payments, accounts, "id")
    return (
        deduplicate_events(payments_to_events(payments, BUCKET_COLUMN), BUCKET_COLUMN),
        bundles,
    )


def _join_dimensions(
    rows: DataFrame,
    subscriptions: DataFrame,
    payment_methods: DataFrame,
    subscription_id: str = "source_reference",
    method_id: str = "payment_method_id",
) -> DataFrame:
    # The narrow lookup comes first, so the subscription's many columns are in no shuffle of the rows.
    methods = payment_methods.selectExpr(
        "payment_method_id", *PAYMENT_METHOD_LOOKUP_COLUMNS
    )
    rows = lookup(rows, methods, method_id, "payment_method_id")
    sold = subscriptions.selectExpr(
        *SUBSCRIPTION_LOOKUP_COLUMNS, "status AS subscription_status"
    )
    return lookup(rows, sold, subscription_id, "global_subscription_id")


def _build_ledger_lines(
    lines: DataFrame, launches: Mapping[str, WaveCutoff]
) -> DataFrame:
    periods = [f"payment_period = {literal(period)}" for period in PERIOD_LENGTHS]
    months, days = (
        case_when_sql(zip(periods, lengths))
        for lengths in zip(*PERIOD_LENGTHS.values())
    )
    period_end = f"date_add(add_months({utc_day_sql('created')}, {months}), {days})"
    launch = case_when_sql(
        (f"region = {literal(region)}", wave_cutoff_sql(at))
        for region, at in launches.items()
    )
    billed, tax, decimals = (
        coalesce_sql(column, "0")
        for column in ("billed_minor", "tax_minor", "currency_decimal_points")
    )
    return project(
        lines,
        LEDGER.names,
        invoice_start=coalesce_sql("service_start", "created"),
        invoice_end=coalesce_sql("service_end", midnight_sql(period_end)),
        is_post_launch=case_when_sql([(f"occurred >= {launch}", "true")]),
        billed_amount=major_units_sql(billed, decimals),
        tax_amount=major_units_sql(tax, decimals),
        revenue_amount=major_units_sql(f"{billed} - {tax}", decimals),
    )


def transaction_extract(
    legacy_events: DataFrame,
    subscriptions: DataFrame,
    payment_methods: DataFrame,
    full_time_regions: Sequence[str] = ("EMEA",),
) -> DataFrame:
    """The older form of the ledger: fewer columns and distinct lines.

    Outside ``full_time_regions`` times are cut to days first, so a payment's retries on one day
    become one line there.
    """
    lines = transaction_ledger(
        legacy_events, subscriptions, payment_methods, launches={}
    )
    keeps_time = isin_optional("region", full_time_regions)
    times = {
        time: F.when(keeps_time, F.col(time)).otherwise(utc_midnight(time))
        for time in LEDGER_TIMESTAMP_COLUMNS
    }
    return lines.selectExpr(*EXTRACT_COLUMNS).withColumns(times).distinct()


def refund_totals(ledger: DataFrame) -> DataFrame:
    """Per payment, the money returned through refunds and chargebacks, as a negative number.

    Events give it in minor units, the older ledger in major units, and the ledger in both.
    """
    totals = {
        "billed_minor": F.zeroifnull(F.sum("billed_minor")).alias("refunded_minor"),
        "billed_amount": exact_sum("billed_amount").alias("total_refunded"),
    }
    return (
        ledger.filter(isin_optional("event_type", REVERSAL_TYPES))
        .groupBy("original_transaction_id")
        .agg(
            F.count("*").alias("reversal_count"),
            *(total for amount, total in totals.items() if amount in ledger.columns),
        )
    )


def with_refunds(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add to each line what was returned on its payment, 0 if nothing.

    ``refunded_transaction_id`` is null on lines whose payment has no refund or chargeback.
    """
    amounts = [
        name for name in ("refunded_minor", "total_refunded") if name in refunds.columns
    ]
    totals = refunds.selectExpr(
        "original_transaction_id AS refunded_transaction_id", *amounts
    )
    return lookup(lines, totals, "event_id", "refunded_transaction_id").fillna(
        0, amounts
    )
