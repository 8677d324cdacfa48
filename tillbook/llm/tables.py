"""Intermediate tables that survive executor loss, and DataFrame helpers shared by several operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.sources.storage import scratch_folder, store_table

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame to shared storage and reads it back.

    The tables are deleted when the context exits, so any result used afterwards must be materialized elsewhere.
    """
    step_ids = count()
    with scratch_folder(spark, label) as scratch_dir:
        yield lambda df: store_table(df, scratch_dir, f"step-{next(step_ids)}")


def is_valid_vector(vector_col: str) -> Column:
    """Check that an array column is non-null and contains only finite numbers."""
    all_finite = F.forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per non-null id, taking the first in descending order of the other columns."""
    sort_cols = [F.desc(name) for name in df.columns if name != id_col]
    row_number = F.row_number().over(Window.partitionBy(id_col).orderBy(*sort_cols))
    return (
        df.dropna(subset=id_col)
        .withColumn("_place", row_number)
        .filter("_place = 1")
        .drop("_place")
    )


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52


def add_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value: Column,
    output_col: str,
    materialize: Materializer,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each row's group. Groups may be of any size.

    The data is range-partitioned and each partition is summed independently, so only one subtotal per
    partition and group is carried across partitions. ``order_cols`` must be unique within each group.
    """

    def sum_preceding(
        col: Column | str, partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(col).over(window), F.lit(0))

    # Range boundaries are chosen by sampling, so materialize the partitions before reading them twice.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_slice"]
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum(value).alias("_total"))
        .select(
            *partition_keys,
            sum_preceding("_total", group_cols, ["_slice"]).alias("_carried"),
        )
    )
    return (
        partitioned_df.join(offsets_df, partition_keys)
        .withColumn(
            output_col,
            F.col("_carried") + sum_preceding(value, partition_keys, order_cols),
        )
        .drop("_slice", "_carried")
    )
