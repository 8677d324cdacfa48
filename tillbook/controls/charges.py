"""Controls for overbilling, excess refunds and direct debits that settle implausibly fast."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import isin_optional
from tillbook.functions.times import WaveCutoff, epoch_hour, on_or_after, utc_day
from tillbook.models.events import EVENT_KEY
from tillbook.models.ledger import with_refunds
from tillbook.models.terms import ATTEMPT_TYPES, SETTLED_TYPES
from tillbook.settings import DEFAULT_REGION_KEY, LedgerCheckCutoff

REFUND_COLUMNS = ("refunded_transaction_id", "total_refunded")


def is_above_price(tax_on_top_regions: Sequence[str]) -> Column:
    """Return a predicate matching ledger lines for payment attempts above the plan price.

    Regions with tax-exclusive pricing compare the net amount; all others compare the gross amount.
    Amount and price are each the double nearest to an exact decimal, so the comparison is exact.
    """
    amount = F.when(
        isin_optional("region", tax_on_top_regions), F.col("revenue_amount")
    ).otherwise(F.col("billed_amount"))
    return isin_optional("event_type", ATTEMPT_TYPES) & (amount > F.col("plan_price"))


def is_checked_in_region(cutoffs: Mapping[str, LedgerCheckCutoff]) -> Column:
    """Return a predicate matching lines on or after their region's cutoff.

    Unlisted regions fall back to the ``default`` cutoff, or are not checked if there is none.
    """
    conditions = {
        region: on_or_after(rule.cutoff_on, rule.since)
        for region, rule in cutoffs.items()
    }
    is_checked = conditions.pop(DEFAULT_REGION_KEY, F.lit(False))
    for region, condition in conditions.items():
        is_checked = F.when(isin_optional("region", [region]), condition).otherwise(
            is_checked
        )
    return is_checked


def overbilled_charges(
    ledger: DataFrame,
    refunds: DataFrame,
    since: WaveCutoff | None,
    tax_on_top_regions: Sequence[str],
    cutoff_on: str = "created",
) -> DataFrame:
    """Return lines for unrefunded payment attempts above the plan price. Accepts either ledger."""
    overbilled = ledger.filter(
        on_or_after(cutoff_on, since) & is_above_price(tax_on_top_regions)
    )
    return (
        with_refunds(overbilled, refunds)
        .filter("total_refunded = 0")
        .drop("refunded_minor")
    )


def over_refunded_payments(events: DataFrame) -> DataFrame:
    """Return payments whose refunds and chargebacks exceed the collected amount, in minor units.

    Typically the customer was refunded and then also won a chargeback. A payment that is
    reported as successful twice counts as collected only once.
    """
    is_charge = "event_type = 'SUCCESSFUL'"
    return (
        events.filter(isin_optional("event_type", SETTLED_TYPES))
        .groupBy(
            "transaction_id",
            "region",
            "user_id",
            "created",
            "payment_provider",
            "currency_code",
        )
        .agg(
            F.expr(
                f"coalesce(max(billed_minor) FILTER (WHERE {is_charge}), 0) AS collected_minor"
            ),
            F.expr(
                f"sum(billed_minor) FILTER (WHERE NOT {is_charge}) AS refunded_minor"
            ),
            F.expr("count_if(event_type = 'REFUNDED') AS refund_count"),
            F.expr("count_if(event_type = 'CHARGEBACK') AS chargeback_count"),
        )
        .selectExpr("*", "-(collected_minor + refunded_minor) AS excess_minor")
        .filter("excess_minor > 0 AND refunded_minor < 0")
    )


def instant_debit_settlements(ledger: DataFrame, funding_source: str) -> DataFrame:
    """Return direct debits reported as paid less than an hour after becoming pending.

    A debit takes days to settle, so this means access was granted before funds arrived. Each
    provider reference's pending and successful lines are ordered by timestamp, with pending lines
    first on ties. A match is a pending line immediately followed by a successful one.

    A reference may have any number of lines, and duplicates do not affect the result: lines are
    aggregated to one row per timestamp, and each window partition spans at most two clock hours.
    """
    is_pending = F.expr("event_type = 'PENDING'")
    line_struct = F.struct(
        *EVENT_KEY, "region", "plan_market", "payment_method_type", "funding_source"
    )
    events_by_timestamp = (
        ledger.filter(isin_optional("funding_source", [funding_source]))
        .filter(isin_optional("event_type", ["PENDING", "SUCCESSFUL"]))
        .filter("provider_reference IS NOT NULL AND occurred IS NOT NULL")
        .groupBy("provider_reference", "occurred")
        .agg(
            F.max(F.when(is_pending, line_struct)).alias("last_pending"),
            F.bool_or(~is_pending).alias("has_success"),
        )
        .withColumn("hour", epoch_hour("occurred"))
    )

    # Replicate each row into the previous hour's partition so lead() works across hour boundaries.
    window_spec = Window.partitionBy("provider_reference", "window_hour").orderBy(
        "occurred"
    )
    success_only_time = F.expr("CASE WHEN last_pending IS NULL THEN occurred END")
    settled_at = F.when(F.col("has_success"), F.col("occurred")).otherwise(
        F.lead(success_only_time).over(window_spec)
    )
    return (
        events_by_timestamp.selectExpr(
            "*", "explode(array(hour - 1, hour)) AS window_hour"
        )
        .withColumn("settled", settled_at)
        .filter("window_hour = hour AND last_pending IS NOT NULL")
        .filter("settled < occurred + INTERVAL 1 HOUR")
        .withColumns(
            {"pending_day": utc_day("occurred"), "settled_day": utc_day("settled")}
        )
        .select(
            "last_pending.region",
            "provider_reference",
            "last_pending.plan_market",
            "last_pending.payment_method_type",
            "last_pending.funding_source",
            "pending_day",
            "settled_day",
        )
        .distinct()
    )
