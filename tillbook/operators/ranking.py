"""Skew-tolerant deduplication and ranking that avoid sending an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.sql_text import quoted
from tillbook.functions.text import exclude_columns
from tillbook.sources.storage import materialize


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row for each distinct combination of ``keys``.

    Spark runs a first-row window as a group limit before and after the shuffle, so duplicates are
    reduced map-side. Filters on ``keys`` are pushed below the shuffle and unused non-key columns
    are pruned, a combination that a plain ``distinct`` does not allow.
    """
    partition_by_sql = ", ".join(map(quoted, keys))
    row_number_sql = f"row_number() OVER (PARTITION BY {partition_by_sql} ORDER BY {quoted(keys[0])}) AS _copy"
    return df.selectExpr("*", row_number_sql).filter("_copy = 1").drop("_copy")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Partial aggregation keeps one row per key in each task before the shuffle.
    """
    fields_sql = ", ".join(map(quoted, exclude_columns(df.columns, *keys)))
    order_by_sql = ", ".join(map(quoted, order_by))
    latest = F.expr(f"max_by(struct({fields_sql}), struct({order_by_sql})) AS _latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Number each group's rows from 1 in ascending order, nulls first. Null keys form a group.

    Equivalent to a ``row_number`` window, but scales to groups of any size. The data is evenly
    range-partitioned and rows are numbered within each partition, then offset by their group's
    row count in the preceding partitions.
    """
    # The row position lets a range boundary fall between equal rows. Boundaries are sampled, so
    # materialize the partitions to keep them stable across reads.
    partitioned = materialize(
        df.withColumn("_position", F.monotonically_increasing_id())
        .repartitionByRange(*keys, *order_by, "_position")
        .withColumn("_slice", F.spark_partition_id())
        .drop("_position")
    ).withColumn("_group", F.struct(*keys))

    preceding_partitions = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's last group can continue into the next, and only its first can have started
    # earlier. Both broadcasts therefore hold at most one row per partition.
    last_groups = partitioned.groupBy("_slice").agg(F.max("_group").alias("_slice_end"))
    offsets = (
        partitioned.join(
            F.broadcast(last_groups), F.expr("_group = _slice_end"), "left_semi"
        )
        .groupBy("_group", "_slice")
        .count()
        .select(
            "_group",
            "_slice",
            F.sum("count").over(preceding_partitions).alias("_earlier"),
        )
        .filter("_earlier > 0")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        partitioned.repartitionById(num_partitions, "_slice")
        .withColumn(output_column, local_row_number)
        .join(F.broadcast(offsets), ["_group", "_slice"], "left")
        .withColumn(
            output_column,
            F.expr(f"CAST({output_column} + coalesce(_earlier, 0) AS INT)"),
        )
        .drop("_group", "_slice", "_earlier")
    )
