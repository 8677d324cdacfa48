"""Pairwise row comparison within arbitrarily large buckets, using tiles of bounded size.

Each bucket is split into blocks, and a tile holds one or two blocks. Every pair of rows to compare
is handled by exactly one tile. Pairs are generated inside the task and never materialized as rows.

Rows in the same ``group`` need no comparison. The largest group of a large bucket gets dedicated
blocks that are never paired with each other, so a large cluster of near-duplicates has linear cost.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import allow_skew_split

TILE_KEY = ("low_block", "high_block")

STRIP_ROWS = 128


def assign_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    id_col: str,
    load: Column,
    block_load: int,
) -> DataFrame:
    """Replicate each row to every tile that needs it. Each block's total ``load`` is about ``block_load``."""
    isolated_load = F.when(F.col("load") > block_load, F.col("largest.load")).otherwise(
        0
    )
    layouts_df = (
        df.groupBy(*bucket_cols, "group")
        .agg(F.sum(load).alias("load"))
        .groupBy(*bucket_cols)
        .agg(
            F.sum("load").alias("load"),
            F.max(F.struct("load", "group")).alias("largest"),
        )
        .filter("largest.load < load")
        .select(
            *bucket_cols,
            F.col("largest.group").alias("largest_group"),
            F.ceil(isolated_load / block_load).alias("own_blocks"),
            F.ceil((F.col("load") - isolated_load) / block_load).alias("open_blocks"),
        )
    )
    is_isolated = "own_blocks > 0 AND group = largest_group"
    id_hash = f"xxhash64({id_col})"
    return (
        df.join(allow_skew_split(layouts_df), list(bucket_cols))
        .selectExpr(
            *df.columns,
            f"if({is_isolated}, open_blocks + pmod({id_hash}, own_blocks), pmod({id_hash}, open_blocks)) AS block",
            f"explode(sequence(0, open_blocks + if({is_isolated}, 0, own_blocks) - 1)) AS partner",
        )
        .withColumns(
            {
                TILE_KEY[0]: F.least("block", "partner"),
                TILE_KEY[1]: F.greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def iter_strips(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left indices, right indices, mask of pairs to compare) for ``STRIP_ROWS`` left rows at a time."""
    block = tile["block"].to_numpy()
    group = tile["group"].to_numpy()
    low, high = (tile[name][0].as_py() for name in TILE_KEY)
    all_left = np.flatnonzero(block == low)
    all_right = np.flatnonzero(block == high)
    for start in range(0, len(all_left), STRIP_ROWS):
        left = all_left[start : start + STRIP_ROWS]
        right = all_right[start + 1 :] if low == high else all_right
        yield left, right, (group[left, None] != group[right]) & (
            (left[:, None] < right) | (low != high)
        )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(lists), -1)
