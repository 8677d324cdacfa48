"""Test MinHash signatures against theoretical values and duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    reference_components,
    words_of,
)
from tests.records import make_df, values
from tillbook.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    compute_signatures_and_bands,
    prune_large_buckets,
)
from tillbook.llm.tables import scratch_tables


def brute_force_duplicate_groups(
    texts: list[str | None], threshold_pct: int
) -> list[tuple]:
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    edges = (
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    )
    components = reference_components(range(len(texts)), edges)
    return [
        (n, len(shingles[n]), components[n], components[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("size", [20, 1000])
def test_corrected_jaccard_estimate_is_unbiased(bits, size):
    config = MinHashConfig(bits=bits)
    rng = np.random.default_rng(0)
    for similarity in (0, 0.5, 0.8):
        unions = rng.integers(0, 2**64, (300, size), np.uint64)
        num_exclusive = round(size * (1 - similarity) / 2)
        left, left_bands = compute_signatures_and_bands(
            list(unions[:, num_exclusive:]), config
        )
        right, right_bands = compute_signatures_and_bands(
            list(unions[:, :-num_exclusive]), config
        )
        assert config.estimate(left, right).mean() == pytest.approx(
            similarity, abs=0.012
        )
        assert (left_bands == right_bands).mean() == pytest.approx(
            similarity**config.band_rows, abs=0.015
        )
    assert left.shape == (300, 4 * bits)
    assert (config.estimate(left, right) >= config.least_estimate).all() and (
        left_bands == right_bands
    ).any(axis=1).all()


@pytest.mark.parametrize(
    "plan",
    [MinHashConfig(85), MinHashConfig(85, block_load=12_000, crowd=3)],
    ids=["whole buckets", "split buckets"],
)
def test_groups_match_brute_force(spark, plan):
    rng = random.Random(plan.block_load)
    original = random_text(rng, 120)
    passage = random_text(rng, 80)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *[original.upper()] * 30,
        *(apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(90)),
        *(f"{passage} {random_text(rng, rng.randint(4, 20))}" for _ in range(50)),
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)), plan)
    assert values(groups_df) == brute_force_duplicate_groups(texts, 85)


def test_large_bucket_with_shared_passage_is_pruned_to_possible_matches(spark):
    rng = random.Random(0)
    passage = random_text(rng, 89)
    suffix_lengths = [15, 16, 0, *[40] * 20]
    docs = documents(
        spark,
        (
            (n, f"{passage} {random_text(rng, length)}")
            for n, length in enumerate(suffix_lengths)
        ),
    )
    rows = [(1, n, n, 85 + length) for n, length in enumerate(suffix_lengths)] + [
        (2, 9, 9, 125)
    ]
    members_df = make_df(
        spark, "bucket long, doc_id long, group long, n_shingles long", rows
    )
    with scratch_tables(spark, "test") as store:
        pruned_df = prune_large_buckets(
            members_df,
            docs.select("doc_id", "text"),
            MinHashConfig(85, crowd=10),
            store,
        )
        assert values(pruned_df, "bucket", "doc_id") == [(1, 0), (1, 2), (2, 9)]


def test_applies_exact_threshold_and_keeps_one_row_per_group(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 80)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
    ]
    rows += [
        rows[0],
        rows[1],
        (None, rows[0][1]),
        (None, "other"),
        (5, None),
        (6, None),
        (7, "é b"),
        (8, "É b"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs, MinHashConfig(80))
    assert deduped_df.columns == docs.columns and values(deduped_df, "doc_id") == [
        None,
        None,
        1,
        3,
        4,
        5,
        6,
        7,
        8,
    ]


def test_empty_input_yields_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
