"""Controls for overdue, pending, incorrectly scheduled and at-risk subscription renewals."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.sql_text import case_when_sql, literal
from tillbook.functions.text import names, isin_optional
from tillbook.functions.times import on_or_after, on_or_before, utc_day
from tillbook.models.terms import IS_DIRECT, IS_LIVE
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import at_day_grain
from tillbook.settings import DEFAULT_REGION_KEY, GracePeriodRule

MONTHS_PER_PERIOD = {"MONTH": 1, "YEAR": 12}

UNBILLED_COLUMNS = names("""
    global_subscription_id tenant realm region status provider_type provider_name
    direct_subscription_type plan_market product_type bundle product_name tier_type internal_name
    price_plan_type payment_period period_frequency plan_price plan_currency
    start_day direct_affiliate_start_day next_renewal_day next_retry_day
    base_subscription_id previous_subscription_global_id user_id email registered_day last_login_day
    last_charge_result last_charge_created_day last_charge_occurred_day last_invoice_start_day
    last_invoice_end_day
""")

RENEWAL_ANOMALY_COLUMNS = names("""
    global_subscription_id user_id realm region plan_market provider_type provider_name
    subscribed_in_site status start_day next_retry_day product_type tier_type product_name
    payment_period instalment_type period_frequency next_renewal_day next_renewal_check
""")

# Reasons a renewal is likely to be declined, in priority order; the first match is reported.
RENEWAL_RISKS = {
    "NO_PAYMENT_METHOD": "payment_method_id IS NULL",
    "METHOD_NOT_VALID": "method_status <> 'VALID'",
    "CARD_EXPIRED": "card_expiry < date_format(next_renewal_day, 'yyyy-MM')",
}

AT_RISK_COLUMNS = names("""
    global_subscription_id region user_id email product_name plan_price plan_currency
    next_renewal_day direct_payment_method_id
""")


def unbilled_subscriptions(
    subscriptions: DataFrame,
    latest_charges: DataFrame,
    as_of: date,
    grace_rules: Mapping[str, GracePeriodRule],
) -> DataFrame:
    """Return live, paid direct subscriptions past their grace period, with their latest charge.

    These customers still have service but are not being billed. ``grace_rules`` maps regions to
    rules, with ``default`` as the fallback. Without a fallback, unlisted regions are not checked.
    """
    unbilled = overdue_subscriptions(subscriptions, as_of, grace_rules)
    join_condition = F.expr("global_subscription_id = source_reference")
    return at_day_grain(
        unbilled.join(latest_charges, join_condition, "left"), UNBILLED_COLUMNS
    )


def overdue_subscriptions(
    subscriptions: DataFrame, as_of: date, grace_rules: Mapping[str, GracePeriodRule]
) -> DataFrame:
    """Return the subscriptions reported by :func:`unbilled_subscriptions`, without joining charges."""

    def build_overdue_condition(rule: GracePeriodRule) -> Column:
        condition = on_or_before(
            "next_renewal_date", as_of - timedelta(days=rule.days_overdue)
        )
        if rule.wave_markets_only:
            condition &= F.isnotnull("launch_wave")
        if rule.unless_retry_planned:
            condition &= F.isnull("next_retry_date")
        return condition

    rules = dict(grace_rules)
    is_overdue = (
        build_overdue_condition(rules.pop(DEFAULT_REGION_KEY))
        if DEFAULT_REGION_KEY in rules
        else F.lit(False)
    )
    for region, rule in rules.items():
        is_overdue = F.when(
            isin_optional("region", [region]), build_overdue_condition(rule)
        ).otherwise(is_overdue)

    return subscriptions.filter(f"{IS_LIVE} AND {IS_DIRECT} AND plan_price > 0").filter(
        is_overdue
    )


def renewal_date_anomalies(
    subscriptions: DataFrame,
    as_of: date,
    skip_wave_markets: bool = False,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return live direct subscriptions whose next renewal is null or over one billing period away.

    In both cases the next charge would be late. Only monthly and yearly plans are checked.
    ``extra_columns`` adds subscription columns, such as ``email``, to the output.
    """
    months_map = F.create_map(
        *(F.lit(value) for pair in MONTHS_PER_PERIOD.items() for value in pair)
    )
    months_ahead = F.col("period_frequency") * F.try_element_at(
        months_map, "payment_period"
    )
    is_on_time = utc_day("next_renewal_date") <= F.add_months(
        F.lit(as_of), months_ahead
    )

    candidates = subscriptions.filter(f"{IS_LIVE} AND {IS_DIRECT}")
    candidates = candidates.filter(isin_optional("payment_period", MONTHS_PER_PERIOD))
    if skip_wave_markets:
        candidates = candidates.filter("launch_wave IS NULL")
    anomalies = candidates.filter(~is_on_time.eqNullSafe(True)).withColumn(
        "next_renewal_check", F.lit("not expected")
    )
    return at_day_grain(anomalies, (*RENEWAL_ANOMALY_COLUMNS, *extra_columns))


def subscriptions_in_grace(
    subscriptions: DataFrame,
    as_of: date,
    provider_types: Sequence[str] = ("Direct",),
    include_today: bool = True,
) -> DataFrame:
    """Count active subscriptions pending renewal by region and due date, newest first.

    Redelivered duplicates are counted once.
    """
    last_due_day = as_of if include_today else as_of - timedelta(days=1)
    return (
        subscriptions.filter("status = 'ACTIVE'")
        .filter(isin_optional("provider_type", provider_types))
        .filter(on_or_before("next_renewal_date", last_due_day))
        .withColumn("next_renewal_day", utc_day("next_renewal_date"))
        .groupBy("region", "next_renewal_day")
        .agg(F.count_distinct("global_subscription_id").alias("subscription_count"))
        .orderBy(F.desc("next_renewal_day"), "region")
    )


def renewals_at_risk(
    subscriptions: DataFrame, payment_methods: DataFrame, as_of: date, days_ahead: int
) -> DataFrame:
    """Return paid direct renewals due within ``days_ahead`` days that lack a valid payment method.

    These customers can be asked for a new card before the charge fails. A card is valid through the
    end of its expiry month.
    """
    upcoming = (
        subscriptions.filter(f"status = 'ACTIVE' AND {IS_DIRECT} AND plan_price > 0")
        .filter(on_or_after("next_renewal_date", as_of))
        .filter(on_or_before("next_renewal_date", as_of + timedelta(days=days_ahead)))
    )
    methods = payment_methods.selectExpr(
        "payment_method_id", "status AS method_status", "card_expiry"
    )
    risk_sql = case_when_sql(
        (condition, literal(reason)) for reason, condition in RENEWAL_RISKS.items()
    )
    renewals = at_day_grain(upcoming, AT_RISK_COLUMNS)
    return (
        lookup(renewals, methods, "direct_payment_method_id", "payment_method_id")
        .selectExpr(
            *AT_RISK_COLUMNS, "method_status", "card_expiry", f"{risk_sql} AS risk"
        )
        .filter("risk IS NOT NULL")
    )
