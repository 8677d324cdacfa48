"""Spark session configuration. These settings affect job performance only, never results."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# Static settings that can only be set at session creation.
STARTUP_SETTINGS = {
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide a skewed partition.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job's queries share most of their generated code, which exceeds the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

QUERY_SETTINGS = {
    # Skew detection uses compressed size, and a single account's rows compress very well. With the
    # defaults, a partition holding a third of all rows can go undetected.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting payments when every build-side partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile larger methods, and the code generated for the event rules is near this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# The default timestamp encoding has no statistics, which prevents data skipping on time filters.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Runtime sizes are more reliable than planner estimates, so this threshold can exceed Spark's default.
MEASURED_BROADCAST_LIMIT = "64m"

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MIN_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
PARALLELISM_FIRST_KEY = "spark.sql.adaptive.coalescePartitions.parallelismFirst"

# Nested records take about ten times their Parquet size in memory, so cap splits at a size a task can sort.
SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
SORTABLE_SPLIT = 16 * 2**20

_writes_lock = threading.Lock()
_active_write_counts: Counter[SparkSession] = Counter()
_write_settings_exit_stacks: dict[SparkSession, ExitStack] = {}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session in UTC; ``settings`` extend or override the defaults."""
    builder = SparkSession.builder.appName("tillbook").config(
        "spark.sql.session.timeZone", "UTC"
    )
    if master:
        builder = builder.master(master)
    return apply_default_settings(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply the default query settings without overriding values already set on the session."""
    # List directories of many small files with one task per core instead of one per file.
    num_cores = spark.sparkContext.defaultParallelism
    settings = QUERY_SETTINGS | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)
    }
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        settings["spark.sql.adaptive.autoBroadcastJoinThreshold"] = (
            MEASURED_BROADCAST_LIMIT
        )
    for key, value in get_unset_settings(spark, settings).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; a negative value means it is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def enough_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily raise the initial and minimum shuffle partition counts to at least ``count``.

    AQE coalesces partitions by compressed size, which ignores how much rows widen downstream.
    Very small partitions may still be coalesced.
    """
    default_min_partitions = (
        spark.sparkContext.defaultParallelism
        if spark.conf.get(PARALLELISM_FIRST_KEY).lower() == "true"
        else 1
    )
    defaults = {
        INITIAL_PARTITIONS: spark.conf.get("spark.sql.shuffle.partitions"),
        MIN_PARTITION_NUM_KEY: default_min_partitions,
    }
    keys_to_override = (
        key
        for key, default in defaults.items()
        if count > int(spark.conf.get(key, None) or default)
    )
    with session_settings(spark, dict.fromkeys(keys_to_override, str(count))):
        yield


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so each task can sort its split without spilling."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    with session_settings(
        spark,
        (
            {SPLIT_SIZE: str(SORTABLE_SPLIT)}
            if max_partition_bytes > SORTABLE_SPLIT
            else {}
        ),
    ):
        yield


@contextmanager
def own_write(spark: SparkSession) -> Iterator[None]:
    """Apply the default write settings only while a tillbook write is active in the session.

    Writes are reference-counted because they run concurrently and Spark only reads these settings
    from the session.
    """
    with _writes_lock:
        if not _active_write_counts[spark]:
            _write_settings_exit_stacks[spark] = ExitStack()
            _write_settings_exit_stacks[spark].enter_context(
                session_settings(spark, get_unset_settings(spark, WRITE_SETTINGS))
            )
        _active_write_counts[spark] += 1
    try:
        yield
    finally:
        with _writes_lock:
            _active_write_counts[spark] -= 1
            if not _active_write_counts[spark]:
                del _active_write_counts[spark]
                _write_settings_exit_stacks.pop(spark).close()
