"""Bloom filter pre-filtering to avoid shuffling a large table for a selective join.

The join keys of the other side grow with the data and cannot be broadcast, but a Bloom filter of
them has a configurable size. All bits for a key fall in one 64-bit word (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007), so the filter is a table of words, and
a membership test is a single lookup in a broadcast join.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 3

# This load factor gives a false positive rate of about 1%.
KEYS_PER_WORD = 4

# Caps the broadcast at about 100 MB. Beyond this, more keys raise the false positive rate.
MAX_WORDS = 1 << 21


@dataclass(frozen=True)
class KeyFilter:
    """Blocked Bloom filter that splits a table on an integer ``key`` into possible matches and definite non-matches.

    Null is treated as a regular key. Both outputs keep all input columns, regardless of their names.
    """

    key: str
    size: int
    words: DataFrame

    @classmethod
    def of(
        cls, keys_df: DataFrame, key: str, max_words: int = MAX_WORDS
    ) -> "KeyFilter":
        """Build a filter from ``keys_df``, which is read several times and should be materialized."""
        num_words = max(1, min(max_words, math.ceil(keys_df.count() / KEYS_PER_WORD)))
        word_index, mask = _word_index_and_mask(F.col(key), num_words)
        return cls(
            key,
            num_words,
            keys_df.groupBy(word_index.alias("place")).agg(
                F.bit_or(mask).alias("word")
            ),
        )

    def perhaps_listed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key was added to the filter, plus any false positives."""
        return self._tested(df, "left_semi")

    def not_listed(self, df: DataFrame) -> DataFrame:
        """Return the definite non-matches, the complement of :meth:`perhaps_listed`."""
        return self._tested(df, "left_anti")

    def _tested(self, df: DataFrame, join_type: str) -> DataFrame:
        word_index, mask = _word_index_and_mask(df[self.key], self.size)
        might_contain = (self.words["place"] == word_index) & (
            self.words["word"].bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self.words), might_contain, join_type)


def _word_index_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bitmask. Each bit position uses six hash bits, and the index uses the rest."""
    key_hash = F.xxhash64(key.cast("long"))
    positions = (
        F.shiftrightunsigned(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words, reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
