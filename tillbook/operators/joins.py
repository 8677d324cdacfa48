"""Skew-tolerant joins against keyed tables.

Subscriptions, users, payment methods and analysts' key lists all grow, so a side is broadcast only
if Spark's estimate or a row count shows it is small. Otherwise both sides are shuffled, and adaptive
query execution (AQE) splits the partition of a hot or null key across multiple tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import get_broadcast_threshold

MAX_BROADCAST_ROWS = 500_000

_MAX_PARTITIONS = 2**31 - 1


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner, without shuffling or merging partitions.

    AQE splits a skewed join only if both sides come directly from a shuffle and the next operator
    does not rely on the join's partitioning. A table that was just grouped by the join key needs no
    further shuffle, which silently disables skew handling; so does grouping by that key right after
    the join. A ``coalesce`` to more partitions than exist prevents partitioning reuse in both cases.
    """
    return df.coalesce(_MAX_PARTITIONS)


def can_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether an ID table with ``row_count`` rows can be broadcast."""
    return row_count <= MAX_BROADCAST_ROWS and get_broadcast_threshold(spark) >= 0


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str, lookup_key: str | None = None
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, leaving the lookup columns null for unmatched rows.

    ``lookup_df`` must be unique on ``lookup_key``, which defaults to ``on``. A differently named key
    is kept in the result and indicates a match. If ``lookup_df`` was grouped by its key and none of
    its columns is used downstream, Spark eliminates the join and never reads the table.
    """
    condition = on if lookup_key in (None, on) else F.expr(f"{on} = {lookup_key}")
    return df.join(allow_skew_split(lookup_df), condition, "left")


def semi_join(df: DataFrame, keys_df: DataFrame, *on: str) -> DataFrame:
    """Return rows whose ``on`` columns match a row of ``keys_df``. Null keys never match."""
    return df.join(_distinct_keys(keys_df, on), list(on), "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, *on: str) -> DataFrame:
    """Return rows whose ``on`` columns match no row of ``keys_df``. Rows with null keys are kept."""
    return df.join(_distinct_keys(keys_df, on), list(on), "left_anti")


def flag_matches(
    df: DataFrame, keys_df: DataFrame, on: str, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's ``on`` value is in ``keys_df``."""
    joined = df.join(
        _distinct_keys(keys_df, (flag_column,)), F.col(on) == F.col(flag_column), "left"
    )
    return joined.withColumn(flag_column, F.isnotnull(flag_column))


def split_by_hash_filter(
    df: DataFrame, hashes: DataFrame, row_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``row_hash`` may be in ``hashes`` and the rest.

    The 64-bit hashes are broadcast as a bounded bitmap (a single-hash Bloom filter). False positives grow
    as it fills, so an exact check must follow. If broadcasting is disabled, every row is a candidate.
    """
    if not can_broadcast(df.sparkSession, MAX_BROADCAST_ROWS):
        return df, df.limit(0)

    def get_word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(value, 6), F.lit(MAX_BROADCAST_ROWS))

    def get_bit_mask(value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
        )

    key_hash = F.col("_hash")
    bitmap = (
        hashes.toDF("_hash")
        .groupBy(get_word_index(key_hash).alias("_word"))
        .agg(F.bit_or(get_bit_mask(key_hash)).alias("_bits"))
    )
    is_set = (get_word_index(row_hash) == F.col("_word")) & (
        get_bit_mask(row_hash).bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(F.broadcast(bitmap), is_set, "left_semi"), df.join(
        F.broadcast(bitmap), is_set, "left_anti"
    )


def split_duplicate_candidates(
    df: DataFrame, *on: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates and unique rows by ``on``, shuffling only hashes.

    The input is scanned several times, so this is best suited to materialized tables.
    """
    row_hash = F.xxhash64(*on)
    return split_by_hash_filter(
        df, df.groupBy(row_hash).count().filter("count > 1").drop("count"), row_hash
    )


def _distinct_keys(keys_df: DataFrame, on: tuple[str, ...]) -> DataFrame:
    # AQE never splits the right side of these joins, so deduplicate it first to remove any skew.
    return allow_skew_split(keys_df.toDF(*on).distinct())
