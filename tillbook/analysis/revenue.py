"""Revenue metrics: USD conversion, recognition by service month and paying user counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents
from tillbook.functions.text import isin_optional
from tillbook.functions.times import utc_day, utc_month
from tillbook.models.terms import SETTLED_TYPES
from tillbook.operators.reshape import union_all

# 2^14 registers give a standard error of 0.8 percent in a sketch of 16 KB.
HLL_LG_CONFIG_K = 14


def settled_revenue_usd(ledger: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Aggregate settled revenue per region, month and currency, converted to USD at daily rates.

    Missing rates are forward-filled from the latest earlier day. The ledger is pre-aggregated by
    day, so the forward-fill window runs over daily totals rather than individual payments.
    """
    daily_totals = (
        _get_settled_lines(ledger)
        .withColumn("day", utc_day("occurred"))
        .groupBy("region", "currency", "day")
        .agg(
            F.count("*").alias("lines"),
            F.sum(to_cents("revenue_amount")).alias("cents"),
        )
    )
    usd_rates = fx_rates.filter(
        "base_currency = 'USD' AND exchange_rate > 0"
    ).selectExpr("target_currency AS currency", "rate_date AS day", "exchange_rate")
    # Rate rows have a null `lines` value, so they sort before the revenue rows of the same day.
    forward_fill_window = (
        Window.partitionBy("currency")
        .orderBy("day", "lines")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    usd_amount_sql = "CAST(cents / rate / 100 AS DECIMAL(38, 12))"
    return (
        union_all([daily_totals, usd_rates])
        .withColumn(
            "rate", F.last("exchange_rate", ignorenulls=True).over(forward_fill_window)
        )
        .filter("lines IS NOT NULL")
        .groupBy(
            "region",
            F.date_format("day", "yyyy-MM").alias("occurred_month"),
            "currency",
        )
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(if(rate IS NULL, lines, 0)) AS unconverted_count"),
            F.expr("sum(cents) / 100 AS revenue_amount"),
            F.expr(
                f"CAST(round(coalesce(sum({usd_amount_sql}), 0), 2) AS DOUBLE) AS revenue_usd"
            ),
        )
    )


def revenue_recognition(ledger: DataFrame) -> DataFrame:
    """Prorate settled revenue across service months by the number of service days in each.

    An annual payment is recognized over a year, and a refund reverses revenue in the same months.
    An invoice whose end is missing or not after its start is recognized on its first day. Lines are
    aggregated per invoice period before proration, and each month's amount is the difference of two
    cumulative totals, so the result reconciles with the ledger to the cent.
    """
    group_keys = ("region", "currency", "product_name")
    first_day = utc_day("invoice_start")
    period_totals = (
        _get_settled_lines(ledger)
        .withColumns(
            {
                "first_day": first_day,
                "end_day": F.greatest(utc_day("invoice_end"), first_day + 1),
            }
        )
        .groupBy(*group_keys, "first_day", "end_day")
        .agg(F.sum(to_cents("revenue_amount")).alias("cents"))
    )

    def recognized_before_sql(day: str) -> str:
        elapsed_days_sql = (
            f"datediff(least(greatest({day}, first_day), end_day), first_day)"
        )
        return f"CAST(cents AS DECIMAL(20, 0)) * {elapsed_days_sql} DIV datediff(end_day, first_day)"

    last_month_offset_sql = (
        "int(months_between(trunc(end_day - 1, 'month'), trunc(first_day, 'month')))"
    )
    recognized_cents_sql = f"coalesce({recognized_before_sql('add_months(month, 1)')} - {recognized_before_sql('month')}, cents)"
    return (
        period_totals.selectExpr(
            "*", f"explode_outer(sequence(0, {last_month_offset_sql})) AS nth"
        )
        .selectExpr("*", "add_months(trunc(first_day, 'month'), nth) AS month")
        .groupBy(*group_keys, F.date_format("month", "yyyy-MM").alias("service_month"))
        .agg(F.expr(f"sum({recognized_cents_sql}) / 100 AS recognized_amount"))
    )


def paying_users_approx(events: DataFrame) -> DataFrame:
    """Estimate distinct paying users per region and month, with totals labelled ``ALL``.

    Each task builds one HyperLogLog sketch per region and month, and the totals merge those sketches.
    """
    monthly_sketches = (
        events.filter("event_type = 'SUCCESSFUL' AND billed_minor > 0")
        .filter("user_id IS NOT NULL AND occurred IS NOT NULL")
        .groupBy("region", utc_month("occurred").alias("month"))
        .agg(
            F.count("*").alias("charges"),
            F.hll_sketch_agg(F.xxhash64("user_id"), HLL_LG_CONFIG_K).alias("payers"),
        )
    )
    return (
        monthly_sketches.cube("region", "month")
        .agg(
            F.sum("charges").alias("charges"), F.hll_union_agg("payers").alias("payers")
        )
        .selectExpr(
            "coalesce(region, 'ALL') AS region",
            "coalesce(date_format(month, 'yyyy-MM'), 'ALL') AS period_label",
            "charges AS charge_count",
            "hll_sketch_estimate(payers) AS paying_users",
        )
    )


def _get_settled_lines(ledger: DataFrame) -> DataFrame:
    # Exclude lines without a plan, as their amounts are still in minor units.
    settled = ledger.filter(isin_optional("event_type", SETTLED_TYPES)).filter(
        "price_plan_id IS NOT NULL"
    )
    return settled.withColumn("currency", F.upper("currency_code"))
