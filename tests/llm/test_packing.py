"""Tests for token encoding against the reference tokenizer, and for sequence packing by reconstructing documents."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_rows,
    read_sample_rows,
)
from tillbook.llm import queries
from tillbook.llm.packing import (
    PackingConfig,
    pack_documents,
    pack_lengths,
    group_windows_into_steps,
)
from tillbook.llm.tokens import TextEncoder

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "a",
    "The",
    "'s",
    "'",
    "é",
    "😀",
    "12",
    ".",
    "<|endoftext|>",
    "<|",
    "\0",
]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.get_default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer) -> TextEncoder:
    return TextEncoder(tokenizer)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def group_contiguous_pieces(
    pieces: list[dict], group_by: str, order_by: str
) -> list[list[dict]]:
    """Group pieces by ``group_by`` and assert that each group is contiguous in ``order_by``, starting at 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order_by]):
        groups[piece[group_by]].append(piece)
    for group in groups.values():
        assert [piece[order_by] for piece in group] == [
            0,
            *accumulate(piece["length"] for piece in group[:-1]),
        ]
    return list(groups.values())


@given(st.lists(TEXTS, min_size=1, max_size=6))
@settings(max_examples=500, deadline=None)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [
        encode_text(tokenizer, t) for t in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_bpe = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    ids, lengths = TextEncoder(word_bpe).encode(pa.array(["Two  Words", None]))
    assert ids.tolist() == encode_text(word_bpe, "Two  Words") and lengths.tolist() == [
        2,
        0,
    ]


@given(st.lists(st.integers(1, 200) | st.integers(1, 12)), st.integers(0, 3))
def test_every_token_is_packed_once_and_at_most_one_window_is_underfilled(
    lengths, max_gap
):
    windows = pack_lengths(lengths, PackingConfig(tiers=(4, 16, 64), max_gap=max_gap))
    packed = [
        (tier, window)
        for tier, tier_windows in windows.items()
        for window in tier_windows
    ]
    tokens = [
        (doc, start + n)
        for _, window in packed
        for size, doc, start in window.pieces
        for n in range(size)
    ]
    assert sorted(tokens) == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]
    assert all(
        0 < sum(piece.length for piece in window.pieces) == tier - window.gap <= tier
        for tier, window in packed
    )
    assert (
        sum(window.gap > (max_gap if tier == 64 else 0) for tier, window in packed) <= 1
    )


def test_short_documents_fill_long_windows_before_opening_new_ones():
    windows = pack_lengths([12, 4, 3, 1, 36], PackingConfig(tiers=(4, 16), max_gap=0))
    lengths = {
        tier: sorted([p.length for p in window.pieces] for window in tier_windows)
        for tier, tier_windows in windows.items()
    }
    assert lengths == {16: [[12, 4], [16], [16]], 4: [[3, 1], [4]]}


def test_attention_cost_is_balanced_across_devices_in_each_step():
    rng = random.Random(0)
    windows = pack_lengths(
        [rng.randint(1, 256) for _ in range(3000)], PackingConfig(tiers=(256,))
    )[256]
    for step in list(group_windows_into_steps(windows, per_device=4, devices=8))[:-1]:
        costs = Counter()
        for device, window in step:
            costs[device] += window.attention_cost
        assert (
            len(step) == 32
            and len(costs) == 8
            and max(costs.values()) < 1.05 * min(costs.values())
        )


def test_edge_case_and_duplicate_rows_round_trip(spark, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "One"),
        (None, "no id"),
        (9, random_text(random.Random(0), 20_000)),
    ]
    config = PackingConfig(tiers=(8, 64), pool_tokens=100)
    pieces = collect_rows(
        pack_documents(
            documents(spark, rows), queries.get_default_tokenizer_file(), 7, config
        )
    )
    group_contiguous_pieces(pieces, "sequence_id", "offset")
    reconstructed = [
        (
            group[0]["doc_id"],
            tuple(np.frombuffer(b"".join(piece["ids"] for piece in group), "<u4")),
        )
        for group in group_contiguous_pieces(pieces, "row_id", "start")
    ]
    assert Counter(reconstructed) == Counter(
        (doc_id, (*encode_text(tokenizer, text), 7)) for doc_id, text in rows
    )
    assert pack_documents(
        documents(spark, []), queries.get_default_tokenizer_file()
    ).isEmpty()


def test_corpus_is_packed_with_minimal_padding(spark, data_dir, tokenizer):
    ids_by_doc = {
        doc["doc_id"]: [*encode_text(tokenizer, doc["text"]), 0]
        for doc in read_sample_rows(data_dir, "documents")
    }
    pieces = collect_rows(queries.packed_sequences(spark, str(data_dir / "sf0.01")))
    for piece in pieces:
        token_ids = np.array(ids_by_doc[piece["doc_id"]], "<u4")
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        assert piece["doc_tokens"] == len(token_ids)
    assert len(group_contiguous_pieces(pieces, "doc_id", "start")) == len(ids_by_doc)
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert (
        sum(piece["length"] for piece in pieces)
        == total_tokens
        > 0.995 * sum(seq[0]["tier"] for seq in sequences)
    )
