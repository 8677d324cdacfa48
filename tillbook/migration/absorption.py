"""Migration checks for a smaller service whose customers were migrated to the main service's plans."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.sql_text import strip_enum_prefix_sql
from tillbook.functions.text import contains_ignore_case, names, isin_optional
from tillbook.functions.times import utc_day
from tillbook.models.subscriptions import ENUM_PREFIXES
from tillbook.models.terms import IS_LIVE
from tillbook.operators.joins import lookup, allow_skew_split
from tillbook.operators.reshape import at_day_grain
from tillbook.sources.regional import flatten_entity

WEB = "WEB"

PLAN_COLUMNS = names("""
    price_plan_id side realm provider internal_name plan_market price_plan_type payment_period price
    plan_currency created
""")

MIGRATED_SUBSCRIPTION_COLUMNS = names("""
    global_subscription_id realm user_id direct_subscription_type status base_subscription_id
    termination_code termination_reason started_with_free_trial in_free_trial
    start_day end_day next_renewal_day cancellation_day termination_day
    purchase_territory direct_affiliate iap_pause_day iap_pause_reason iap_pause_code
    price_plan_id plan_price payment_period period_frequency price_plan_type provider internal_name
    plan_market
""")

MIGRATED_PAYMENT_COLUMNS = names("""
    transaction_id realm user_id created global_subscription_id price_plan_id provider plan_price
    plan_currency price_plan_type payment_period internal_name plan_market
""")


def select_plans(
    plans_df: DataFrame,
    realm: str,
    name_parts: Sequence[str] = (),
    provider: str | None = None,
) -> DataFrame:
    """Filter price plans by realm and, optionally, by provider and by internal names containing any of
    ``name_parts``. All matching is case-insensitive."""
    plans_df = plans_df.filter(isin_optional("lower(realm)", [realm.lower()]))
    if provider:
        plans_df = plans_df.filter(isin_optional("lower(provider)", [provider.lower()]))
    if name_parts:
        plans_df = plans_df.filter(
            reduce(
                or_,
                (contains_ignore_case("internal_name", part) for part in name_parts),
            )
        )
    return plans_df


def migration_plans(
    source_plans_df: DataFrame, target_plans_df: DataFrame
) -> DataFrame:
    """Union the original (SOURCE) and replacement (TARGET) plans, newest first within each side."""
    return (
        source_plans_df.withColumn("side", F.lit("SOURCE"))
        .unionByName(target_plans_df.withColumn("side", F.lit("TARGET")))
        .selectExpr(*PLAN_COLUMNS)
        .orderBy("side", F.desc("created"), "price_plan_id")
    )


def migrated_users_by_day(
    migration_records_df: DataFrame, users_df: DataFrame
) -> DataFrame:
    """Count mapped users by registration day in the new system.

    Mappings with no matching user are grouped under a null day but are not counted.
    """
    mappings_df = (
        flatten_entity(migration_records_df, "userMapping")
        .filter("NOT ignored")
        .distinct()
    )
    return (
        lookup(mappings_df, users_df, "userId", "user_id")
        .withColumn("registered_day", utc_day("registered_timestamp"))
        .groupBy("registered_day")
        .agg(F.count("user_id").alias("user_count"))
    )


def migrated_subscriptions(
    subscriptions_df: DataFrame, target_plans_df: DataFrame, realm: str
) -> DataFrame:
    """Return a realm's live subscriptions on the replacement plans."""
    live_df = (
        subscriptions_df.filter(isin_optional("lower(realm)", [realm.lower()]))
        .withColumn(
            "status", F.expr(strip_enum_prefix_sql("status", ENUM_PREFIXES["status"]))
        )
        .filter(IS_LIVE)
    )
    return at_day_grain(
        live_df.join(_with_plan_price(target_plans_df), "price_plan_id"),
        MIGRATED_SUBSCRIPTION_COLUMNS,
    )


def migrated_transactions(
    payments_df: DataFrame,
    subscriptions_df: DataFrame,
    target_plans_df: DataFrame,
    realm: str,
) -> DataFrame:
    """Return a realm's payments for subscriptions on the replacement plans, regardless of payment status."""
    migrated_df = subscriptions_df.select("global_subscription_id", "price_plan_id")
    migrated_df = migrated_df.join(_with_plan_price(target_plans_df), "price_plan_id")
    return (
        payments_df.filter(isin_optional("realm", [realm]))
        .join(
            allow_skew_split(migrated_df),
            F.expr("source_reference = global_subscription_id"),
        )
        .selectExpr(*MIGRATED_PAYMENT_COLUMNS)
    )


def _with_plan_price(plans_df: DataFrame) -> DataFrame:
    # The absorbed service displayed all prices with two decimal places, regardless of currency.
    return plans_df.drop("realm", "created").selectExpr(
        "*", "price / 100 AS plan_price"
    )
