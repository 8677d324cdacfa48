"""Assign rows to named shards using a Maglev consistent hashing lookup table.

See Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016).
Slot counts of equally weighted shards differ by at most one, and adding or removing a shard moves
little more than that shard's fraction of the rows.
"""

import heapq
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.sql_text import quoted

# The lookup table is broadcast. Its size is configured and does not depend on the data volume.
MAX_SLOTS = 1 << 22


@dataclass(frozen=True)
class ShardTable:
    """A lookup table that maps each slot to a shard name."""

    owners: tuple[str, ...]

    @classmethod
    def fill(
        cls, shards: Iterable[str] | Mapping[str, float], num_slots: int = 65_537
    ) -> "ShardTable":
        """Build the table round-robin, giving each shard the next free slot in its preference list.

        A shard's preference list depends only on its name, which is hashed to an offset and a stride.
        The list covers every slot because ``num_slots`` is prime. If weights are given, shards receive
        slots in proportion to their weight. Keep ``num_slots`` fixed when the shards change, and allow
        at least 100 slots per shard.
        """
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
        )
        if not weights or min(weights.values()) <= 0:
            raise ValueError(
                "there must be at least one shard, and weights must be positive"
            )
        if not len(weights) <= num_slots <= MAX_SLOTS or not _is_prime(num_slots):
            raise ValueError(
                f"slots must be a prime between the number of shards and {MAX_SLOTS}"
            )

        next_slot = {
            name: xxhash.xxh64_intdigest(name.encode(), 1) % num_slots
            for name in weights
        }
        stride = {
            name: xxhash.xxh64_intdigest(name.encode(), 2) % (num_slots - 1) + 1
            for name in weights
        }
        heap = sorted((0.0, name, 1) for name in weights)
        owners = [None] * num_slots
        for _ in range(num_slots):
            _, name, slot_count = heap[0]
            while owners[next_slot[name]] is not None:
                next_slot[name] = (next_slot[name] + stride[name]) % num_slots
            owners[next_slot[name]] = name
            heapq.heapreplace(heap, (slot_count / weights[name], name, slot_count + 1))
        return cls(tuple(owners))

    def share_moved(self, other: "ShardTable") -> float:
        """Return the expected fraction of rows reassigned by switching to ``other``, which must be the same size."""
        return sum(
            a != b for a, b in zip(self.owners, other.owners, strict=True)
        ) / len(self.owners)


def assign_shards(
    df: DataFrame, table: ShardTable, key_col: str = "doc_id"
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns using a key hash and a broadcast join, without a shuffle.

    Rows with equal keys go to the same shard, as do all rows with a null key. No rows are added or
    dropped, and only the key affects the assignment. Existing ``slot`` or ``shard`` columns are replaced.
    """
    num_slots = len(table.owners)
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"slot": range(num_slots), "shard": table.owners})
    )
    hashed_df = df.withColumn(
        "slot", F.pmod(F.xxhash64(key_col), F.lit(num_slots))
    ).drop("shard")
    other_cols = map(quoted, hashed_df.drop("slot").columns)
    return hashed_df.join(F.broadcast(lookup_df), "slot", "left").select(
        *other_cols, "slot", "shard"
    )


def write_shards(
    df: DataFrame, table: ShardTable, path: str, key_col: str = "doc_id"
) -> DataFrame:
    """Write the rows to a new directory as Parquet partitioned by shard, and return a DataFrame that reads it.

    Large shards are split across as many write tasks as their size requires.
    """
    sharded_df = assign_shards(df, table, key_col)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
