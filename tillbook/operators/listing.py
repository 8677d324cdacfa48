"""Operators for collecting group members into arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import allow_skew_split


def join_group_members(
    groups: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each group's columns to its member rows, using a null-safe inner join on ``keys``."""
    group_key = F.struct(*keys)
    members = df.withColumn("_group", group_key).drop(*keys)
    return members.join(
        allow_skew_split(groups.withColumn("_group", group_key)), "_group"
    ).drop("_group")


def collect_members(
    members: DataFrame, keys: Sequence[str], output_column: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per group, with its members' ``fields`` as a sorted array in ``output_column``.

    Count and filter the groups first to avoid collecting those that are not reported. Each array is
    built by one task and must fit Spark's 2 GB row limit; for larger groups, use the member rows.
    """
    return members.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(output_column)
    )
