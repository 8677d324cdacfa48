"""Authorization rates by payment provider. All attempts are counted, including retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import percentage
from tillbook.functions.text import names, isin_optional
from tillbook.functions.times import Cutoff, exclusive_upper_bound, utc_day, utc_month
from tillbook.models.terms import ATTEMPT_TYPES
from tillbook.operators.reshape import at_day_grain
from tillbook.reports.transactions import filter_lines

ROUTE_KEYS = ("payment_provider", "payment_type")

ATTEMPT_COLUMNS = names("""
    region occurred_day payment_provider payment_type event_type event_id user_id
    global_subscription_id
""")


def authorization_rates(events: DataFrame, since: Cutoff) -> DataFrame:
    """Compute the authorization rate by provider, payment type, region and month (``MM-yyyy``)."""
    attempts_df = (
        filter_lines(events, since, "occurred", ATTEMPT_TYPES)
        .filter("payment_provider IS NOT NULL")
        .withColumn("occurred_month", utc_month("occurred"))
    )
    return _with_auth_rate(_count_outcomes(attempts_df, "occurred_month")).withColumn(
        "occurred_month", F.date_format("occurred_month", "MM-yyyy")
    )


def provider_authorization_rates(
    events: DataFrame, provider: str, rollout: Cutoff
) -> DataFrame:
    """Compute a provider's authorization rate after rollout, per day (grain DAY) and overall (ALL)."""
    attempts_df = _provider_attempts(events, provider, rollout)
    daily_df = _count_outcomes(
        attempts_df.withColumn("occurred_day", utc_day("occurred")), "occurred_day"
    )
    overall_keys = ("region", *ROUTE_KEYS)
    daily_keys = ("region", "occurred_day", *ROUTE_KEYS)
    rollup_df = daily_df.groupingSets([daily_keys, overall_keys], *daily_keys).agg(
        F.expr("if(grouping(occurred_day) = 1, 'ALL', 'DAY') AS grain"),
        F.sum("successful").alias("successful"),
        F.sum("failed").alias("failed"),
    )
    return _with_auth_rate(
        rollup_df.select("grain", *daily_keys, "successful", "failed")
    )


def authorization_detail(
    ledger: DataFrame, provider: str, rollout: Cutoff
) -> DataFrame:
    """Return the attempts underlying a provider's rate, deduplicating same-day retries of a payment."""
    return at_day_grain(
        _provider_attempts(ledger, provider, rollout), ATTEMPT_COLUMNS
    ).distinct()


def _provider_attempts(df: DataFrame, provider: str, rollout: Cutoff) -> DataFrame:
    attempts_df = filter_lines(
        df, exclusive_upper_bound(rollout), "occurred", ATTEMPT_TYPES
    )
    return attempts_df.filter(isin_optional("payment_provider", [provider]))


def _count_outcomes(attempts: DataFrame, period_column: str) -> DataFrame:
    return attempts.groupBy("region", period_column, *ROUTE_KEYS).agg(
        F.expr("count_if(event_type = 'SUCCESSFUL') AS successful"),
        F.expr("count_if(event_type <> 'SUCCESSFUL') AS failed"),
    )


def _with_auth_rate(outcomes: DataFrame) -> DataFrame:
    counts_df = outcomes.selectExpr("*", "successful + failed AS attempt_count")
    return counts_df.withColumn("auth_rate", percentage("successful", "attempt_count"))
