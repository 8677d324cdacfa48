"""Incremental upserts into the payment method table from the regional change streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.models.payment_methods import payment_method_versions
from tillbook.models.schemas import PAYMENT_METHODS
from tillbook.sources.raw import RawTables
from tillbook.sources.schemas import LONG, struct
from tillbook.streaming.runner import run_foreach_batch
from tillbook.streaming.sinks import UpsertTable

MERGE_KEY = ("payment_method_id",)


def upsert_payment_methods(
    raw: RawTables,
    target: str,
    checkpoint: str,
    merge_key: Sequence[str] = MERGE_KEY,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert new messages from the regional ``raw_payment_methods`` tables into the target.

    A message replaces the entire row for its key unless a newer version has already arrived, so
    redelivery is idempotent. Tombstones do not delete rows.
    """
    versions = payment_method_versions(raw.read_stream("raw_payment_methods"))
    return run_foreach_batch(
        versions,
        _get_payment_methods_table(target, merge_key).upsert,
        checkpoint,
        every,
    )


def read_current_payment_methods(
    spark: SparkSession, target: str, merge_key: Sequence[str] = MERGE_KEY
) -> DataFrame:
    """Read the table maintained by :func:`upsert_payment_methods`, with the batch model's columns."""
    return (
        _get_payment_methods_table(target, merge_key).read(spark).drop("broker_offset")
    )


def _get_payment_methods_table(target: str, merge_key: Sequence[str]) -> UpsertTable:
    schema = struct(PAYMENT_METHODS, broker_offset=LONG)
    return UpsertTable(target, schema, merge_key, version=["broker_offset"])
