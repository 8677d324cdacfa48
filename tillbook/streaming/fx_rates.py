"""Daily exchange rate ingestion: land responses as CSV files, then append them to the history table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillbook.feeds.fx import (
    FX_RATES_SCHEMA,
    QUOTE_KEYS,
    select_daily_quotes,
    get_rejected_responses,
)
from tillbook.operators.reshape import sanitize_columns
from tillbook.sources.raw import FILE_STREAM_OPTIONS
from tillbook.sources.schemas import DAY, DOUBLE, STRING, struct
from tillbook.sources.storage import join_path, has_files
from tillbook.streaming.sinks import append_evolving

log = logging.getLogger(__name__)

# Rate file columns, named with the headers that downstream consumers expect.
RATE_FILE_SCHEMA = struct(
    **{
        "Date": DAY,
        "Base Currency": STRING,
        "Target Currency": STRING,
        "Exchange Rate": DOUBLE,
    },
    Source=STRING,
)

# Strings round-trip exactly: whitespace is preserved, and empty strings stay distinct from null.
_CSV_OPTIONS = {"header": "true", "escape": '"'}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": "\0",
    "multiLine": "true",
    "recursiveFileLookup": "true",
}


def load_fx_rates(
    payloads: DataFrame, landing: str, target: str, checkpoint: str, source_name: str
) -> dict[str, int]:
    """Write a rate file for each new day in the responses, and append unprocessed files to the target.

    Logs and returns the number of rejected responses by reason. The load is idempotent: a day that
    already has a file is not written again when the same responses are reprocessed.
    """
    rejected_counts = dict(
        get_rejected_responses(payloads).groupBy("problem").count().collect()
    )
    if rejected_counts:
        log.warning("exchange-rate responses rejected: %s", rejected_counts)
    write_rate_files(select_daily_quotes(payloads, source_name), landing)
    append_rate_files(payloads.sparkSession, landing, target, checkpoint)
    return rejected_counts


def write_rate_files(rates: DataFrame, landing: str) -> None:
    """Write the rates not yet in the landing directory as one CSV file per day (``day=<date>/*.csv``)."""
    spark = rates.sparkSession
    # Deduplicate against the landed files, since the history table lags them after an interrupted run.
    if has_files(spark, join_path(landing, "day=*")):
        existing_rates = _select_history_columns(
            spark.read.schema(RATE_FILE_SCHEMA)
            .options(**_CSV_READ_OPTIONS)
            .csv(landing)
        )
        rates = rates.join(
            existing_rates.select(*QUOTE_KEYS).distinct(), list(QUOTE_KEYS), "left_anti"
        )
    (
        rates.repartition(spark.sparkContext.defaultParallelism, "rate_date")
        .select(*FX_RATES_SCHEMA.names, "rate_date")
        .toDF(*RATE_FILE_SCHEMA.names, "day")
        .write.mode("append")
        .partitionBy("day")
        .options(**_CSV_WRITE_OPTIONS)
        .csv(landing)
    )


def append_rate_files(
    spark: SparkSession, landing: str, target: str, checkpoint: str
) -> None:
    """Append unprocessed rate files to the rate history table, and stop when caught up."""
    reader = spark.readStream.schema(RATE_FILE_SCHEMA).options(
        **_CSV_READ_OPTIONS, **FILE_STREAM_OPTIONS
    )
    rates = _select_history_columns(reader.csv(landing)).filter(
        "target_currency IS NOT NULL"
    )
    append_evolving(rates, target, checkpoint)


def _select_history_columns(raw_rates: DataFrame) -> DataFrame:
    return (
        sanitize_columns(raw_rates)
        .withColumnRenamed("Date", "rate_date")
        .select(*FX_RATES_SCHEMA.names)
    )
