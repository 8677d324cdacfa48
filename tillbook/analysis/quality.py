"""Data quality checks for consistency across sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.sql_text import case_when_sql, literal, alias_expressions
from tillbook.functions.times import utc_month
from tillbook.models.event_rules import current_rules, legacy_rules
from tillbook.models.events import EVENT_KEY, apply_rules, nested_field
from tillbook.models.terms import IS_LIVE
from tillbook.operators.joins import lookup
from tillbook.operators.ranking import deduplicate
from tillbook.operators.reshape import union_all

# Event columns compared between the current and legacy rules, keyed by output column prefix.
COMPARED_COLUMNS = {
    "billed": "billed_minor",
    "tax": "tax_minor",
    "currency": "currency_code",
    "tax_country": "tax_country",
}


def event_rule_differences(raw_transactions: DataFrame) -> DataFrame:
    """Count events whose values differ between the current and legacy rules, per region and event type.

    Both rule sets are applied to the same row, so no join is needed.
    """
    current = current_rules(nested_field)
    legacy = legacy_rules(nested_field)
    diff_flags = {
        f"{name}_diff": f"({current[column]}) IS DISTINCT FROM ({legacy[column]})"
        for name, column in COMPARED_COLUMNS.items()
    }
    columns = ("created", *EVENT_KEY, "region", "event_type", *diff_flags)
    compared_events = apply_rules(raw_transactions, current | diff_flags, columns)
    return (
        deduplicate(compared_events, ("created", *EVENT_KEY))
        .groupBy("region", "event_type")
        .agg(
            F.count("*").alias("event_count"),
            *(F.expr(f"count_if({flag}) AS {flag}_count") for flag in diff_flags),
            F.expr(f"count_if({' OR '.join(diff_flags)}) AS any_diff_count"),
        )
    )


def ledger_reference_gaps(
    payments: DataFrame,
    subscriptions: DataFrame,
    payment_methods: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Count payments with no matching subscription, plan, payment method or user, per region and month."""
    subscription_plans = subscriptions.select("global_subscription_id", "price_plan_id")
    method_ids = payment_methods.selectExpr("payment_method_id AS known_method")
    user_ids = users.selectExpr("user_id AS known_user")
    joined = lookup(
        payments, subscription_plans, "source_reference", "global_subscription_id"
    )
    joined = lookup(joined, method_ids, "payment_method_id", "known_method")
    joined = lookup(joined, user_ids, "user_id", "known_user")
    unmatched_conditions = {
        "no_subscription_count": "global_subscription_id IS NULL",
        "no_plan_count": "global_subscription_id IS NOT NULL AND price_plan_id IS NULL",
        "no_method_count": "known_method IS NULL",
        "no_user_count": "known_user IS NULL",
    }
    return (
        joined.groupBy("region", utc_month("created").alias("created_month"))
        .agg(
            F.count("*").alias("transaction_count"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in unmatched_conditions.items()
            ),
        )
        .withColumn("created_month", F.date_format("created_month", "yyyy-MM"))
    )


def store_sales_reconciliation(sales: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Reconcile app-store sales reports with subscription records by store subscription ID.

    The two sources are unioned and aggregated once to avoid join fan-out.
    """
    iap_subscriptions = subscriptions.filter("provider_type = 'IAP'").selectExpr(
        *alias_expressions(
            store_subscription_id="iap_iap_subscription_id",
            recorded="true",
            live=IS_LIVE,
        )
    )
    reported_sales = sales.selectExpr(
        "Store_Subscription_ID AS store_subscription_id",
        "false AS recorded",
        "Units",
        "Report_Date",
    )
    aggregations = {
        "subscription_count": "count_if(recorded)",
        "live_count": "count_if(live)",
        "report_line_count": "count_if(NOT recorded)",
        "net_units": "coalesce(sum(Units), 0)",
        "last_report_day": "max(Report_Date)",
    }
    finding_sql = case_when_sql(
        [
            ("report_line_count = 0", literal("NOT_REPORTED")),
            ("subscription_count = 0", literal("UNKNOWN_SUBSCRIPTION")),
        ],
        otherwise=literal("MATCHED"),
    )
    return (
        union_all([iap_subscriptions, reported_sales])
        .filter("store_subscription_id IS NOT NULL")
        .groupBy("store_subscription_id")
        .agg(*map(F.expr, alias_expressions(**aggregations)))
        .selectExpr("store_subscription_id", f"{finding_sql} AS finding", *aggregations)
    )
