"""Payment volume metrics for monitoring billing health."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import isin_optional
from tillbook.functions.times import Cutoff, epoch_hour, on_or_after, utc_day
from tillbook.models.terms import ATTEMPT_TYPES, STATELESS_TYPES


def daily_payment_volume(
    ledger: DataFrame,
    charges_since: Cutoff,
    refunds_since: Cutoff,
    group_columns: Sequence[str] = ("launch_wave",),
    use_created_time: bool = False,
    distinct: bool = True,
) -> DataFrame:
    """Count successful charges and refunds by region, day and ``group_columns``.

    Rows are grouped by their ``occurred`` date. Charges are filtered on ``created`` to exclude
    payments initiated before a launch, and refunds on ``occurred``. With ``use_created_time``,
    charges are grouped by their ``created`` date and refunds are filtered on their payment's
    creation time. If ``distinct`` is true, duplicate events within a day are counted once.
    """
    is_charge = isin_optional("event_type", ["SUCCESSFUL"])
    is_refund = isin_optional("event_type", ["REFUNDED"])
    timestamp_column = "created" if use_created_time else "occurred"
    count_fn = F.count_distinct if distinct else F.count
    return (
        ledger.filter(
            (is_charge & on_or_after("created", charges_since))
            | (is_refund & on_or_after(timestamp_column, refunds_since))
        )
        .withColumn(
            "occurred_day",
            F.when(is_charge, utc_day(timestamp_column)).otherwise(utc_day("occurred")),
        )
        .groupBy("region", "occurred_day", "event_type", *group_columns)
        .agg(count_fn("event_id").alias("quantity"))
    )


def recurring_billing_by_hour(events: DataFrame, since: Cutoff) -> DataFrame:
    """Count automated payments by region, UTC creation hour and outcome, newest first.

    A missing hour means that the recurring billing job did not run.
    """
    return (
        events.filter("payment_type = 'AUTOMATED'")
        .filter(isin_optional("event_type", (*ATTEMPT_TYPES, *STATELESS_TYPES)))
        .filter(on_or_after("created", since))
        .withColumns({"created_day": utc_day("created"), "hour": epoch_hour("created")})
        .groupBy("region", "created_day", "hour", "event_type")
        .agg(F.count_distinct("event_id").alias("quantity"))
        .withColumn("created_hour", F.expr("format_string('%02d', pmod(hour, 24))"))
        .select("region", "created_day", "created_hour", "event_type", "quantity")
        .orderBy(F.desc("created_day"), F.desc("created_hour"), "region", "event_type")
    )
