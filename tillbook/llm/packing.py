"""Pack documents into training sequences with multiple context lengths.

The algorithm follows Yao et al., "Hierarchical Balance Packing" (2025): assign documents to tiers, pack
each tier, fill gaps in long windows from shorter tiers, and group sequences of similar cost into steps.
Each task packs its own partition one pool of rows at a time, so texts are read and tokenized once and
no shuffle is needed, regardless of data skew.
"""

import os
from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tasks import (
    Batches,
    map_batches,
    lengths_to_offsets,
    batch_by_size,
    slice_batches,
)
from tillbook.llm.tokens import TextEncoder, encoder_for

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long,"
    " tier long, step_id long, device long, row_id long"
)
ENCODE_BATCH_BYTES = 2 << 20

# Fixed per-row cost, added to the token count when sizing pools.
ROW_OVERHEAD = 32

# Row, sequence and step ids start at the partition id multiplied by this value.
IDS_PER_PARTITION = 1 << 33

_length = attrgetter("length")
_gap = attrgetter("gap")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    ``tiers`` lists the context lengths in ascending order. Windows in the longest tier may leave up to
    ``max_gap`` tokens unused, to avoid splitting off tiny fragments; shorter tiers are filled exactly.
    In each step, each of the ``devices`` gets as many same-tier windows as fit in the longest context.
    Documents are packed in pools of ``pool_tokens`` tokens, which bounds memory per task. Each pool may
    leave one window in the shortest tier unfilled, and the last step of each tier incomplete.
    """

    tiers: tuple[int, ...] = (256, 512, 1024)
    max_gap: int = 4
    devices: int = 8
    pool_tokens: int = 4_000_000

    def __post_init__(self):
        if (
            not self.tiers
            or list(self.tiers) != sorted(set(self.tiers))
            or self.tiers[0] < 1
        ):
            raise ValueError("tiers must be positive and ascending")


class Piece(NamedTuple):
    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = Piece(self.length - length, self.document, self.start + length)
        return self._replace(length=length), remainder


@dataclass
class Window:
    gap: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.gap -= piece.length

    @property
    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    eos_id: int = 0,
    plan: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    Each document is its tokenized ``text`` followed by ``eos_id``, for a total of ``doc_tokens`` tokens.
    Every token belongs to exactly one piece. A piece covers ``length`` tokens from ``start``, stored in
    ``ids`` as little-endian 32-bit integers, and is placed at ``offset`` in sequence ``sequence_id``.
    The sequence has context length ``tier`` and is assigned to ``device`` in step ``step_id``. Sequence and
    step ids are unique but not consecutive. Output is deterministic for the same files and partitioning.

    Null or empty text produces only the EOS token, and long texts span multiple sequences. Rows with null
    or duplicate ids are also packed, and ``row_id`` distinguishes them. Other columns are ignored. Empty
    input gives empty output. The tokenizer file only needs to exist on the driver.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def pack_partition(batches: Batches) -> Batches:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = encoder_for(tokenizer_broadcast.value)
        packer = _PartitionPacker(
            plan, TaskContext.get().partitionId() * IDS_PER_PARTITION
        )
        encoded = (
            _Encoded.of(batch, encoder, eos_id)
            for batch in slice_batches(batches, "text", ENCODE_BATCH_BYTES)
        )
        for pool in batch_by_size(
            encoded,
            lambda batch: len(batch.ids) + ROW_OVERHEAD * len(batch.lengths),
            plan.pool_tokens,
        ):
            yield packer.pack(pool)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return map_batches(texts, pack_partition, PIECE_SCHEMA)


def pack_lengths(lengths: list[int], plan: PackingConfig) -> dict[int, list[Window]]:
    """Pack documents of the given lengths into windows, keyed by tier. At most one window is left unfilled."""
    windows = {}
    pending = [Piece(length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    for tier, shorter_tier in zip(plan.tiers[::-1], [*plan.tiers[-2::-1], 0]):
        pending = sorted(
            part for piece in pending for part in _split_to_fit(piece, tier)
        )
        split_index = bisect_right(pending, shorter_tier, key=_length)
        packed, pending = (
            _pack_best_fit(pending[split_index:], tier),
            pending[:split_index],
        )
        _fill_gaps(packed, pending)
        windows[tier], unfilled = _fill_gaps_by_splitting(
            packed, plan.max_gap if tier == plan.tiers[-1] else 0
        )
        if shorter_tier:
            pending += [piece for window in unfilled for piece in window.pieces]
        else:
            windows[tier] += unfilled
    return windows


def group_windows_into_steps(
    windows: list[Window], per_device: int, devices: int
) -> Iterator[list[tuple[int, Window]]]:
    """Group windows of similar attention cost into steps, each a list of ``(device, window)`` pairs.

    The slowest device determines step time, so windows are sorted by cost and assigned in snake order.
    """
    by_cost = sorted(windows, key=attrgetter("attention_cost"), reverse=True)
    device_order = ([*range(devices), *reversed(range(devices))] * per_device)[
        : devices * per_device
    ]
    for start in range(0, len(by_cost), len(device_order)):
        yield list(zip(device_order, by_cost[start : start + len(device_order)]))


def _split_to_fit(piece: Piece, tier: int) -> Iterator[Piece]:
    while piece.length > tier:
        head, piece = piece.cut(tier)
        yield head
    yield piece


def _pack_best_fit(pieces: list[Piece], tier: int) -> list[Window]:
    """Pack pieces into windows using best-fit decreasing. ``pieces`` must be sorted by ascending length."""
    full_windows, open_windows = [], []
    for piece in reversed(pieces):
        index = bisect_left(open_windows, piece.length, key=_gap)
        window = open_windows.pop(index) if index < len(open_windows) else Window(tier)
        window.add(piece)
        if window.gap:
            insort(open_windows, window, key=_gap)
        else:
            full_windows.append(window)
    return full_windows + open_windows


def _fill_gaps(windows: list[Window], short_pieces: list[Piece]) -> None:
    """Move whole pieces from the sorted ``short_pieces`` list into gaps, always choosing the longest that fits."""
    for window in windows:
        while num_fitting := bisect_right(short_pieces, window.gap, key=_length):
            window.add(short_pieces.pop(num_fitting - 1))


def _fill_gaps_by_splitting(
    windows: list[Window], max_gap: int
) -> tuple[list[Window], list[Window]]:
    """Fill gaps with pieces from the emptiest windows, splitting pieces as needed.

    Returns the filled windows and a list of at most one unfilled window.
    """
    filled = [window for window in windows if window.gap <= max_gap]
    unfilled = deque(
        sorted((window for window in windows if window.gap > max_gap), key=_gap)
    )
    while len(unfilled) > 1:
        target, source = unfilled[0], unfilled[-1]
        piece = source.pieces.pop()
        if piece.length > target.gap:
            head, piece = piece.cut(piece.length - target.gap)
            source.pieces.append(head)
        source.gap += piece.length
        target.add(piece)
        if not source.pieces:
            unfilled.pop()
        if target.gap <= max_gap:
            filled.append(unfilled.popleft())
    return filled, list(unfilled)


class _Encoded(NamedTuple):
    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, encoder: TextEncoder, eos_id: int) -> "_Encoded":
        token_ids, lengths = encoder.encode(batch["text"])
        # Copy the document ids so that they do not keep the batch's text buffers in memory.
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        return cls(
            doc_ids, np.insert(token_ids, np.cumsum(lengths), eos_id), lengths + 1
        )


class _PartitionPacker:
    """Packs a partition's pools in order, assigning row, sequence and step ids that are unique across pools."""

    def __init__(self, plan: PackingConfig, first_id: int):
        self._plan = plan
        self._rows = count(first_id)
        self._sequences = count(first_id)
        self._steps = count(first_id)

    def pack(self, pool: list[_Encoded]) -> pa.RecordBatch:
        lengths = np.concatenate([batch.lengths for batch in pool])
        token_ids = [
            ids
            for batch in pool
            for ids in np.split(batch.ids, lengths_to_offsets(batch.lengths)[1:-1])
        ]
        piece_lengths, doc_indices, starts, *placement_columns = np.array(
            list(self._placed(lengths.tolist()))
        ).T
        piece_bytes = (
            token_ids[d][s : s + n].tobytes()
            for d, s, n in zip(doc_indices, starts, piece_lengths)
        )
        return pa.record_batch(
            {
                "doc_id": pa.concat_arrays([batch.doc_ids for batch in pool]).take(
                    doc_indices
                ),
                "start": starts,
                "length": piece_lengths,
                "ids": pa.array(piece_bytes, pa.binary()),
                "doc_tokens": lengths[doc_indices],
                **dict(
                    zip(
                        ("sequence_id", "offset", "tier", "step_id", "device"),
                        placement_columns,
                    )
                ),
                "row_id": np.fromiter(self._rows, np.int64, len(lengths))[doc_indices],
            }
        )

    def _placed(self, lengths: list[int]) -> Iterator[tuple[int, ...]]:
        for tier, windows in pack_lengths(lengths, self._plan).items():
            steps = group_windows_into_steps(
                windows, self._plan.tiers[-1] // tier, self._plan.devices
            )
            for step, step_id in zip(steps, self._steps):
                for (device, window), sequence_id in zip(step, self._sequences):
                    offset = 0
                    for piece in window.pieces:
                        yield *piece, sequence_id, offset, tier, step_id, device
                        offset += piece.length
