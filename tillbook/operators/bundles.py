"""Salted bucketing that lets deduplication and a join share one shuffle, even with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import exclude_columns
from tillbook.operators.joins import lookup, can_broadcast

BUCKET_COLUMN = "_bundle"
BUCKET_SIZE = 2_000


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row ``count`` for each combination of ``keys``, including nulls."""
    return df.groupBy(*keys).count()


def bucket_and_deduplicate(
    df: DataFrame, key_counts: DataFrame, id_column: str, bundle_size: int = BUCKET_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct rows, partitioned by a new :data:`BUCKET_COLUMN`, and a bucket-to-key table.

    ``key_counts`` is the :func:`count_by_key` result for ``df``. It is read several times, so it should
    be materialized. Each key gets one bucket, or is salted by ``id_column`` into buckets of about
    ``bundle_size`` rows. Duplicates are reduced map-side. Lookup results for the buckets can be joined
    back on :data:`BUCKET_COLUMN` without reshuffling the rows.
    """
    keys = exclude_columns(key_counts.columns, "count")

    def build_bucket_key(salt: Column) -> Column:
        return F.struct(*keys, salt.cast("int").alias("number")).alias(BUCKET_COLUMN)

    key_counts = key_counts.select(
        *keys, F.ceil(F.col("count") / bundle_size).alias("_bundles")
    )
    hot_keys = key_counts.filter("_bundles > 1").select(
        F.struct(*keys).alias("_key"), "_bundles"
    )
    if can_broadcast(df.sparkSession, hot_keys.count()):
        hot_keys = F.broadcast(hot_keys)
    deduplicated = (
        lookup(df.withColumn("_key", F.struct(*keys)), hot_keys, "_key")
        .groupBy(
            build_bucket_key(
                F.pmod(F.xxhash64(id_column), F.coalesce("_bundles", F.lit(1)))
            )
        )
        .agg(
            F.collect_set(F.struct(*exclude_columns(df.columns, *keys))).alias("_rows")
        )
        .select(
            BUCKET_COLUMN,
            *(f"{BUCKET_COLUMN}.{name}" for name in keys),
            F.inline("_rows"),
        )
    )
    salted_keys = key_counts.selectExpr(
        *keys, "explode(sequence(0, _bundles - 1)) AS _number"
    )
    return deduplicated, salted_keys.select(build_bucket_key(F.col("_number")), *keys)
