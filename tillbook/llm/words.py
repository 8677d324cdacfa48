"""Word tokenization on ASCII whitespace, and the train/holdout split."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.tasks import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened, ASCII-lowercased words and the word count per text. Null texts have no words."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    offsets = parts.offsets.to_numpy()
    return parts.flatten().filter(is_word), np.diff(
        offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded, ASCII-lowercased words from a batch of texts, in their original order.

    ``codes`` are indices into ``distinct``, so per-word values are computed once per distinct word
    rather than once per occurrence. ``lengths`` holds each text's word count.
    """

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, lengths = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which holds one count per distinct word, over the words of each text."""
        return np.diff(
            lengths_to_offsets(values[self.codes])[lengths_to_offsets(self.lengths)]
        )


def word_count(text_col: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def is_held_out(modulus: int) -> Column:
    """Flag holdout documents: those where the CRC-32 of ``doc_id`` as a string is divisible by ``modulus``."""
    return (F.crc32(F.col("doc_id").cast("string")) % modulus).eqNullSafe(0)
