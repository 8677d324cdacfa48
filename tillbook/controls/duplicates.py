"""Controls for double billing: duplicate charges and concurrent subscriptions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import exact_sum
from tillbook.functions.text import names
from tillbook.functions.times import WaveCutoff, on_or_after, utc_day
from tillbook.models.events import EVENT_KEY
from tillbook.models.ledger import with_refunds
from tillbook.models.status import STATUS_COLUMNS, filter_by_scope
from tillbook.models.terms import IS_DIRECT, IS_LIVE, IS_MAIN
from tillbook.operators.joins import semi_join, lookup, split_duplicate_candidates
from tillbook.operators.listing import collect_members, join_group_members
from tillbook.operators.reshape import at_day_grain, project

# Charges that match on these columns are treated as duplicates.
DUPLICATE_CHARGE_KEYS = names("""
    region user_id source_type created_day service_start_day product_type product_name plan_price
""")
DUPLICATE_INVOICE_KEYS = names(
    "region user_id created_day invoice_start_day product_name plan_price"
)

CHARGE_COLUMNS = ("event_id", "billed_minor", "billed_amount")
CHARGE_TOTAL_COLUMNS = (
    "charge_count",
    "charged_minor",
    "refunds_count",
    "refunded_minor",
)
IS_UNREFUNDED_DUPLICATE = "charge_count > 1 AND refunded_minor = 0"

# Columns that customer support needs to refund a charge.
EVIDENCE_COLUMNS = ("event_id", "provider_reference", "plan_market", "billed_amount")
EVIDENCE_TOTAL_COLUMNS = (
    "charge_count",
    "charged_amount",
    "refunds_count",
    "total_refunded",
)

# Event columns used by the recurring checks; the other ledger columns come from the subscription.
CHECKED_EVENT_COLUMNS = names("""
    event_id original_transaction_id event_type region user_id created service_start source_type
    source_reference billed_minor provider_reference
""")

ACCOUNT_KEYS = ("region", "user_id")


def is_checked_charge(since: WaveCutoff | None) -> Column:
    """Return a predicate matching successful charges with a user ID, created on or after the cutoff."""
    is_paid = F.expr("event_type = 'SUCCESSFUL' AND user_id IS NOT NULL")
    return is_paid & on_or_after("created", since)


def find_duplicate_candidates(ledger: DataFrame, since: WaveCutoff | None) -> DataFrame:
    """Prefilter in-scope charges, dropping most of those that are unique by user, day and product."""
    return split_duplicate_candidates(
        ledger.filter(is_checked_charge(since)),
        "user_id",
        utc_day("created"),
        "product_name",
    )[0]


def aggregate_charge_groups(
    charges: DataFrame, refunds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate charged and refunded amounts by ``keys``, in minor and major units.

    A payment with two success events counts as one charge, but both events contribute to the sums.
    """
    return (
        with_refunds(at_day_grain(charges, (*keys, *CHARGE_COLUMNS)), refunds)
        .groupBy(*keys)
        .agg(
            F.count_distinct("event_id").alias("charge_count"),
            F.zeroifnull(F.sum("billed_minor")).alias("charged_minor"),
            exact_sum("billed_amount").alias("charged_amount"),
            F.count("refunded_transaction_id").alias("refunds_count"),
            F.sum("refunded_minor").alias("refunded_minor"),
            exact_sum("total_refunded").alias("total_refunded"),
        )
    )


def duplicate_charges(
    ledger: DataFrame,
    refunds: DataFrame,
    since: WaveCutoff | None,
    keys: Sequence[str] = DUPLICATE_CHARGE_KEYS,
) -> DataFrame:
    """Return unrefunded groups of duplicate charges, with totals in minor units.

    ``keys`` are ledger columns, or ``<time>_day`` for the date of a timestamp column. A group with
    any refund is excluded, since the customer's case is assumed to have been handled.
    """
    groups = aggregate_charge_groups(
        ledger.filter(is_checked_charge(since)), refunds, keys
    )
    return groups.filter(IS_UNREFUNDED_DUPLICATE).selectExpr(
        *keys, *CHARGE_TOTAL_COLUMNS
    )


def duplicate_charge_lines(
    ledger: DataFrame,
    refunds: DataFrame,
    since: WaveCutoff | None,
    exclude_users: DataFrame | None = None,
    keys: Sequence[str] = DUPLICATE_INVOICE_KEYS,
) -> DataFrame:
    """Return a refund worklist: each unrefunded duplicate charge with its group's totals in major units.

    The ledger may contain redelivered rows. Deduplicating them here produces a single shuffle that
    is reused for both the group aggregation and the join back to individual charges.
    """
    columns = dict.fromkeys((*keys, *EVIDENCE_COLUMNS))
    charges = at_day_grain(
        ledger.filter(is_checked_charge(since)), (*EVENT_KEY, *columns, *CHARGE_COLUMNS)
    )
    charges = charges.distinct()
    duplicate_groups = aggregate_charge_groups(charges, refunds, keys).filter(
        "charge_count > 1 AND total_refunded = 0"
    )
    if exclude_users is not None:
        # An anti join would be pushed below the shared shuffle in only one branch, preventing its reuse.
        excluded_ids = exclude_users.selectExpr("user_id AS excluded").distinct()
        duplicate_groups = lookup(
            duplicate_groups, excluded_ids, "user_id", "excluded"
        ).filter("excluded IS NULL")
    return (
        join_group_members(duplicate_groups, charges, keys)
        .selectExpr(*columns, *EVIDENCE_TOTAL_COLUMNS)
        .distinct()
    )


def duplicate_charge_evidence(
    lines: DataFrame, keys: Sequence[str] = DUPLICATE_INVOICE_KEYS
) -> DataFrame:
    """Aggregate :func:`duplicate_charge_lines` output to one row per group, with an array of its charges."""
    group_columns = (*keys, *EVIDENCE_TOTAL_COLUMNS)
    return project(
        collect_members(lines, group_columns, "transactions_detail", EVIDENCE_COLUMNS),
        (*keys, "transactions_detail", *EVIDENCE_TOTAL_COLUMNS),
        charge_count="int(charge_count)",
        refunds_count="int(refunds_count)",
    )


def find_multi_subscription_users(subscriptions: DataFrame) -> DataFrame:
    """Return users with multiple live, directly billed main subscriptions in a region, with the count."""
    return (
        _filter_billed_main_subscriptions(subscriptions)
        .groupBy(*ACCOUNT_KEYS)
        .agg(F.count("*").alias("subscription_count"))
        .filter("subscription_count > 1")
    )


def duplicate_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return each user from :func:`find_multi_subscription_users` with an array of the matching subscriptions."""
    user_subscriptions = join_group_members(
        find_multi_subscription_users(subscriptions),
        _filter_billed_main_subscriptions(subscriptions),
        ACCOUNT_KEYS,
    ).withColumn("start_date", utc_day("start_date").cast("string"))
    detail_columns = ("product_name", "status", "start_date", "global_subscription_id")
    count_column = "subscription_count"
    grouped = collect_members(
        user_subscriptions,
        (*ACCOUNT_KEYS, count_column),
        "subscription_details",
        detail_columns,
    )
    return grouped.selectExpr(
        *ACCOUNT_KEYS, "subscription_details", f"int({count_column}) AS {count_column}"
    )


def duplicate_subscription_detail(status: DataFrame) -> DataFrame:
    """Return all live subscriptions, in any channel, of the users from :func:`find_multi_subscription_users`."""
    flagged_users = find_multi_subscription_users(status).select(*ACCOUNT_KEYS)
    return semi_join(
        filter_by_scope(status, "active"), flagged_users, *ACCOUNT_KEYS
    ).selectExpr(*STATUS_COLUMNS)


def _filter_billed_main_subscriptions(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.filter(
        f"{IS_LIVE} AND {IS_DIRECT} AND {IS_MAIN} AND user_id IS NOT NULL"
    )
