"""Reports on directly billed subscriptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import exclude_columns, names, isin_optional
from tillbook.functions.times import Cutoff, on_or_after
from tillbook.models.status import RELATED_IDS, SUBSCRIBER_PROFILE, filter_by_scope
from tillbook.models.terms import IS_DIRECT, IS_LIVE, IS_MAIN
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import at_day_grain

LIFECYCLE_DAYS = names("""
    start_day direct_affiliate_start_day next_renewal_day next_retry_day end_day cancellation_day
""")

LAST_CHARGE_COLUMNS = names("""
    card_provider funding_source last_charge_created_day last_charge_result last_charge_reason
    last_invoice_start_day last_invoice_end_day
""")

COHORT_KEYS = (*SUBSCRIBER_PROFILE, *LIFECYCLE_DAYS)
SUBSCRIBER_KEYS = (*COHORT_KEYS, *LAST_CHARGE_COLUMNS)


def subscriber_summary(
    status_df: DataFrame, scope: str = "live", by: Sequence[str] = SUBSCRIBER_KEYS
) -> DataFrame:
    """Count direct subscriptions in a scope, such as ``live`` or ``all``, grouped by the ``by`` columns."""
    direct_df = filter_by_scope(status_df, scope).filter(IS_DIRECT)
    return (
        at_day_grain(direct_df, by)
        .groupBy(*by)
        .agg(F.count("*").alias("subscription_count"))
    )


def subscriber_detail(status_df: DataFrame, scope: str = "live") -> DataFrame:
    """Return the subscriptions counted by :func:`subscriber_summary`, with their last invoice amount and IDs."""
    columns = (
        "global_subscription_id",
        *SUBSCRIBER_KEYS,
        "last_invoice_amount",
        *RELATED_IDS,
    )
    return at_day_grain(filter_by_scope(status_df, scope).filter(IS_DIRECT), columns)


def market_launch_cohort(
    status_df: DataFrame, market: str, launch_cutoff: Cutoff
) -> DataFrame:
    """Count live or terminated main subscriptions started in a market since its launch."""
    cohort_df = (
        status_df.filter(isin_optional("plan_market", [market]))
        .filter(f"{IS_MAIN} AND ({IS_LIVE} OR status = 'TERMINATED')")
        .filter(on_or_after("start_date", launch_cutoff))
    )
    return subscriber_summary(cohort_df, "all", COHORT_KEYS)


def instalment_plan_switches(subscriptions_df: DataFrame) -> DataFrame:
    """Return subscriptions that switched to an instalment plan, with their previous plan type."""
    switched_df = subscriptions_df.filter(
        f"{IS_DIRECT} AND price_plan_type = 'INSTALMENTS'"
        " AND previous_subscription_global_id IS NOT NULL"
    )
    predecessors_df = subscriptions_df.selectExpr(
        "global_subscription_id AS predecessor_id",
        "price_plan_type AS previous_price_plan_type",
    )
    report_columns = exclude_columns(
        COHORT_KEYS, "last_payment_provider", "launch_wave"
    )
    return at_day_grain(
        lookup(
            switched_df,
            predecessors_df,
            "previous_subscription_global_id",
            "predecessor_id",
        ),
        (
            "global_subscription_id",
            *report_columns,
            *RELATED_IDS,
            "previous_price_plan_type",
        ),
    )
