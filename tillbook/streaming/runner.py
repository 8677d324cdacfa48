"""Helpers for running streaming queries with an available-now or processing-time trigger."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.session import is_local, get_unset_settings, own_write, session_settings

STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Late rows are never dropped, so state is never evicted. RocksDB keeps it off-heap
# and uploads only each batch's changelog.
STATE_STORE_SETTINGS = {
    f"{STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra read for every write.
    f"{STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], None]

# A query copies its session's configuration on startup, so queries must start one at a time.
_query_start_lock = threading.Lock()


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Process all data that has arrived since the last run with this checkpoint, then stop.

    With a ``trigger_interval`` such as ``"1 minute"``, return immediately and leave the query running.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    settings = dict(STATE_STORE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and the default 200 is excessive in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock, own_write(spark), session_settings(
        spark, get_unset_settings(spark, settings)
    ):
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    if not trigger_interval:
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return query


def run_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """:func:`run` a stream with a ``foreachBatch`` handler, which must be idempotent."""

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution (AQE) for stateful streams. The batch itself is
        # already planned, and the handler's joins need AQE re-enabled to split skewed partitions.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_batch_with_aqe
    )
    return run(stream_df.sparkSession, writer, checkpoint, trigger_interval)
