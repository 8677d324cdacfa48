"""Controls for revenue leakage: service provided without payment."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.sql_text import case_when_sql, literal, alias_expressions
from tillbook.functions.text import names
from tillbook.functions.times import utc_day_sql
from tillbook.models.terms import IS_DIRECT
from tillbook.operators.joins import lookup, allow_skew_split

SUBSCRIPTION = "global_subscription_id"
REPORT_COLUMNS = names("region user_id status price_plan_id plan_price plan_currency")

# Classifies a gap by its position in the service period. The first match applies; the default is INNER.
GAP_KINDS = {
    "WHOLE": "gap_start = served_from AND gap_end = served_until",
    "LEADING": "gap_start = served_from",
    "TRAILING": "gap_end = served_until",
}

# Folds over the sorted paid periods. A zero-length sentinel period at the end of service closes the last gap.
_GAPS_SQL = """aggregate(
    array_append(
        filter(coalesce(periods, array()), period -> period.paid_from < served_until),
        named_struct('paid_from', served_until, 'paid_until', served_until)),
    named_struct('reached', served_from, 'gaps', CAST(array() AS array<struct<gap_start: date, gap_end: date>>)),
    (walk, period) -> named_struct(
        'reached', greatest(walk.reached, period.paid_until),
        'gaps', if(
            period.paid_from > walk.reached,
            array_append(walk.gaps, named_struct('gap_start', walk.reached, 'gap_end', period.paid_from)),
            walk.gaps)),
    walk -> walk.gaps)"""


def unpaid_service_gaps(
    subscriptions: DataFrame, ledger: DataFrame, as_of: date
) -> DataFrame:
    """Return each maximal range of unpaid service days for directly billed subscriptions with a positive price.

    Service runs from the start date to the earlier of the termination date and ``as_of``. A successful
    charge covers its invoice period regardless of its amount or later refunds. End dates are exclusive.

    Charges are aggregated to one period per subscription and start date before ``collect_list``, so
    array size is bounded by the number of days, not payments, and duplicates do not affect the result.
    """
    paid_periods = ledger.filter(
        f"event_type = 'SUCCESSFUL' AND {SUBSCRIPTION} IS NOT NULL"
    ).selectExpr(
        SUBSCRIPTION,
        *alias_expressions(
            paid_from=utc_day_sql("invoice_start"),
            paid_until=utc_day_sql("invoice_end"),
        ),
    )
    periods_by_subscription = (
        allow_skew_split(paid_periods.filter("paid_from < paid_until"))
        .groupBy(SUBSCRIPTION, "paid_from")
        .agg(F.max("paid_until").alias("paid_until"))
        .groupBy(SUBSCRIPTION)
        .agg(
            F.sort_array(F.collect_list(F.struct("paid_from", "paid_until"))).alias(
                "periods"
            )
        )
    )
    service_date_exprs = alias_expressions(
        served_from=utc_day_sql("start_date"),
        served_until=f"least({utc_day_sql('termination_date')}, DATE '{as_of}')",
    )
    service_periods = subscriptions.filter(
        f"{IS_DIRECT} AND plan_price > 0"
    ).selectExpr(SUBSCRIPTION, *REPORT_COLUMNS, *service_date_exprs)
    gap_kind_sql = case_when_sql(
        ((condition, literal(name)) for name, condition in GAP_KINDS.items()),
        literal("INNER"),
    )
    return (
        lookup(
            service_periods.filter("served_from < served_until"),
            periods_by_subscription,
            SUBSCRIPTION,
        )
        .selectExpr("*", f"inline({_GAPS_SQL})")
        .selectExpr(
            SUBSCRIPTION,
            "gap_start",
            "gap_end",
            *alias_expressions(
                gap_days="datediff(gap_end, gap_start)", gap_kind=gap_kind_sql
            ),
            *REPORT_COLUMNS,
        )
    )
