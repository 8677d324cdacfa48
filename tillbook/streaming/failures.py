"""Hourly counts of soft and hard payment failures, updated incrementally from the attempt log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.times import SECONDS_PER_HOUR, epoch_hour
from tillbook.models.attempts import attempt_log
from tillbook.sources.raw import RawTables
from tillbook.sources.schemas import LONG, STRING, TIMESTAMP, struct
from tillbook.streaming.runner import run_foreach_batch
from tillbook.streaming.sinks import UpsertTable, first_arrivals

FAILURE_KEY_SCHEMA = struct(
    hour_start=TIMESTAMP, failure_kind=STRING, failure_reason=STRING
)
HOURLY_FAILURES_SCHEMA = struct(
    FAILURE_KEY_SCHEMA, failure_count=LONG, transaction_count=LONG
)


def count_hourly_failures(attempts: DataFrame) -> DataFrame:
    """Count failures and distinct failed transactions per UTC hour, kind and reason (batch or streaming).

    Streaming does not support distinct counts, and a set of IDs per hour would grow without bound in
    an outage. Instead, failures are deduplicated by transaction within each group and then counted.
    """
    group_keys = FAILURE_KEY_SCHEMA.names
    failures = (
        attempts.filter("updated_at IS NOT NULL AND failure_reason IS NOT NULL")
        .withColumn(
            "hour_start",
            F.timestamp_seconds(epoch_hour("updated_at") * SECONDS_PER_HOUR),
        )
        .select(*group_keys, "transaction_id")
    )
    distinct_failures = first_arrivals(
        failures.filter("transaction_id IS NOT NULL"), failures.columns
    )
    return (
        failures.selectExpr(*group_keys, "false AS is_first")
        .unionByName(distinct_failures.selectExpr(*group_keys, "true AS is_first"))
        .groupBy(*group_keys)
        .agg(
            F.expr("count_if(NOT is_first) AS failure_count"),
            F.expr("count_if(is_first) AS transaction_count"),
        )
    )


def monitor_failures(
    raw: RawTables, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert counts into ``target`` from new log rows. Late rows count toward their event-time hour."""
    counts = count_hourly_failures(attempt_log(raw.read_stream("payment_attempts")))
    return run_foreach_batch(
        counts, _get_failure_counts_table(target).upsert, checkpoint, every
    )


def read_failure_counts(spark: SparkSession, target: str) -> DataFrame:
    """Read the counts maintained by :func:`monitor_failures`."""
    return _get_failure_counts_table(target).read(spark)


def _get_failure_counts_table(target: str) -> UpsertTable:
    return UpsertTable(target, HOURLY_FAILURES_SCHEMA, FAILURE_KEY_SCHEMA.names)
