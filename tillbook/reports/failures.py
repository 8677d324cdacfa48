"""Reports on failed payment attempts, numbered chronologically.

The log can be heavily skewed toward a reseller account or null user IDs, so row numbering splits
groups across tasks.
"""

from datetime import date

from pyspark.sql import DataFrame

from tillbook.functions.text import names
from tillbook.functions.times import on_or_after, utc_day
from tillbook.models.attempts import HARD_FAILURE, SOFT_FAILURE
from tillbook.operators.ranking import number_rows

FAILURE_EVENT_TYPES = {SOFT_FAILURE: "RETRYING", HARD_FAILURE: "FAILED"}

_FAILURE_COLUMNS = names(
    "attempt_timestamp service_start service_end event_type failure_reason"
)

# Attempts are ordered by timestamp. The other columns are tie-breakers for deterministic ordering.
_SORT_COLUMNS = names("""
    attempt_timestamp transaction_id failure_reason event_type invoice_id service_start service_end
""")


def failed_attempts_by_invoice(attempt_log: DataFrame) -> DataFrame:
    """Return each failure with its row number among all log entries for the same user and invoice.

    Rows are numbered before filtering to failures, so ``attempt_number`` can have gaps.
    """
    attempts_df = (
        attempt_log.withColumnsRenamed(
            {"updated_at": "attempt_timestamp", "failure_kind": "event_type"}
        )
        .replace(FAILURE_EVENT_TYPES, subset=["event_type"])
        .selectExpr("user_id", *_SORT_COLUMNS)
    )
    return (
        number_rows(
            attempts_df, ["user_id", "invoice_id"], _SORT_COLUMNS, "attempt_number"
        )
        .filter("failure_reason IS NOT NULL")
        .selectExpr(
            "user_id",
            "invoice_id",
            "attempt_number",
            "transaction_id",
            *_FAILURE_COLUMNS
        )
    )


def failed_attempts_by_period(
    attempt_log: DataFrame, since: date, user_id: str | None = None
) -> DataFrame:
    """Return failures for service periods starting on or after ``since``, numbered per user and period."""
    failures_df = attempt_log.filter("has_history AND failure_reason IS NOT NULL")
    if user_id is not None:
        failures_df = failures_df.filter(failures_df.user_id == user_id)
    # A whole-day cutoff drops entire groups, so it is safe to apply before row numbering.
    failures_df = (
        failures_df.filter(on_or_after("service_start", since))
        .withColumnsRenamed(
            {"created": "attempt_timestamp", "failure_kind": "event_type"}
        )
        .selectExpr("user_id", *_SORT_COLUMNS)
        .withColumn("service_start_day", utc_day("service_start"))
    )
    partition_keys = ["user_id", "service_start_day"]
    return number_rows(
        failures_df, partition_keys, _SORT_COLUMNS, "attempt_number"
    ).selectExpr(*partition_keys, "attempt_number", "invoice_id", *_FAILURE_COLUMNS)
