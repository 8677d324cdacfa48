"""Monthly roll-forward of the subscription base."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.sql_text import case_when_sql, literal, alias_expressions
from tillbook.functions.times import previous_month, utc_day_sql
from tillbook.operators.joins import flag_matches

GROUP_KEYS = ("region", "provider_type", "plan_currency")

PERIODS_PER_YEAR = {"DAY": 365, "WEEK": 52, "MONTH": 12, "YEAR": 1}

MOVEMENTS = {
    "new_count": "step = 1 AND NOT is_switch",
    "switched_in_count": "step = 1 AND is_switch",
    "switched_out_count": "step = -1 AND is_switch",
    "lost_count": "step = -1 AND NOT is_switch",
}


def subscription_rollforward(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute opening, new, switched, lost and closing subscription counts, and the annualized closing list value.

    Returns one row per region, provider type, currency and month, from the group's first start to the
    last complete month before ``as_of``. Only a termination ends a subscription, and subscriptions that
    end before they start are excluded. A start counts as a switch if the subscription references a
    predecessor, and a termination counts as a switch if the subscription has a successor.

    Each subscription produces one start movement and at most one termination movement. Running totals
    are computed over the monthly aggregates only.
    """
    last_month_sql = f"DATE '{previous_month(as_of)[0]}'"
    predecessors = subscriptions.select("previous_subscription_global_id")
    start_month_sql, end_month_sql = (
        f"trunc({utc_day_sql(column)}, 'month')"
        for column in ("start_date", "termination_date")
    )
    movements_sql = f"stack(2, {start_month_sql}, 1, previous_subscription_global_id IS NOT NULL, {end_month_sql}, -1, has_successor)"
    monthly_movements = (
        flag_matches(
            subscriptions, predecessors, "global_subscription_id", "has_successor"
        )
        .filter("start_date <= coalesce(termination_date, start_date)")
        .selectExpr(
            *GROUP_KEYS,
            f"{_annual_price_cents_sql()} AS cents",
            f"{movements_sql} AS (month, step, is_switch)",
        )
        .filter(f"month <= {last_month_sql}")
        .groupBy(*GROUP_KEYS, "month")
        .agg(
            F.sum("step").alias("net_count"),
            F.expr("sum(step * cents) AS net_cents"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in MOVEMENTS.items()
            ),
        )
    )

    month_window = Window.partitionBy(*GROUP_KEYS).orderBy("month")
    month_offsets_sql = f"sequence(0, int(months_between(coalesce(add_months(next_month, -1), {last_month_sql}), month)))"
    return (
        monthly_movements.withColumn(
            "closing_count", F.sum("net_count").over(month_window)
        )
        .withColumn("closing_cents", F.sum("net_cents").over(month_window))
        .withColumn("next_month", F.lead("month").over(month_window))
        .selectExpr("*", f"explode({month_offsets_sql}) AS quiet_months")
        .selectExpr(
            *GROUP_KEYS,
            "date_format(add_months(month, quiet_months), 'yyyy-MM') AS report_month",
            "closing_count - if(quiet_months = 0, net_count, 0) AS opening_count",
            *alias_expressions(
                **{name: f"if(quiet_months = 0, {name}, 0)" for name in MOVEMENTS}
            ),
            "closing_count",
            "closing_cents / 100D AS closing_annual_value",
        )
    )


def _annual_price_cents_sql() -> str:
    """Build SQL for the annualized plan price in cents, rounded half away from zero; 0 if price or period is unknown."""
    periods_sql = case_when_sql(
        (f"payment_period = {literal(name)}", str(n))
        for name, n in PERIODS_PER_YEAR.items()
    )
    cents_sql = f"CAST(plan_price AS DECIMAL(24, 8)) * {periods_sql} * 100"
    frequency_sql = "greatest(period_frequency, 1L)"
    return f"coalesce((2 * {cents_sql} + int(signum(plan_price)) * {frequency_sql}) DIV (2 * {frequency_sql}), 0)"
