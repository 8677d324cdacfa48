"""Test binary codes against theoretical bounds and duplicate groups against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.records import make_df, values
from tillbook.llm.embedding_dedup import (
    BinaryCodes,
    EmbeddingDedupConfig,
    RoundedVectors,
    embedding_duplicate_groups,
    rotate,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_rows(spread: float) -> list[tuple]:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 24))[np.maximum(rng.integers(-20, 40, 400), 0)]
    # Half of the vectors are close enough to their centroid to form cliques.
    noise = rng.normal(0, spread, centroids.shape) * rng.choice([0.2, 1], (400, 1))
    vectors = (centroids + noise).astype(np.float32)
    vectors[::7] = vectors[0]
    return [(n, vector.tolist(), int(n % 5 == 0)) for n, vector in enumerate(vectors)]


def brute_force_duplicate_groups(rows: list[tuple], threshold: float) -> list[tuple]:
    vectors = np.array([row[1] for row in rows])
    labels = np.array([row[2] for row in rows])
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    components = reference_components(range(len(rows)), np.argwhere(adjacency).tolist())
    return [
        (n, adjacency[n].sum(), components[n], components[n] == n)
        for n in range(len(rows))
    ]


def test_estimates_are_unbiased_and_within_error_bounds():
    pair = np.zeros((2, 40))
    pair[0, 0], pair[1, :2] = 1, (0.93, math.sqrt(1 - 0.93**2))
    errors, margins = [], []
    for seed in range(1000):
        rotated = rotate(pair, seed)
        codes = BinaryCodes.of(rotated[:1])
        errors.append(0.93 - codes.estimates(rotated[1:]).item())
        margins.append(codes.margins(0.93, miss_rate=0.05).item())
    assert np.mean(errors) == pytest.approx(0, abs=0.004)
    assert 0 < np.mean(np.array(errors) > margins) < 0.05


def test_quantized_query_estimates_are_unbiased_and_within_error_bounds():
    pair = np.zeros((2, 40))
    pair[0, 0], pair[1, :2] = 1, (0.999, math.sqrt(1 - 0.999**2))
    errors, margins = [], []
    for seed in range(1000):
        rotated = rotate(pair, seed)
        codes = BinaryCodes.of(rotated[:1])
        quantized = RoundedVectors.of(rotated[1:], seed)
        assert (
            quantized.levels.shape == (1, 32)
            and np.abs(quantized.restored() - rotated[1:]).max() < quantized.steps
        )
        errors.append(0.999 - codes.estimates(quantized.restored()).item())
        margins.append(
            codes.margins(0.999, miss_rate=0.05, step=quantized.steps.item()).item()
        )
    assert np.mean(errors) == pytest.approx(0, abs=0.003)
    assert np.mean(np.array(errors) > margins) < 0.05


def test_error_bound_prunes_nearly_all_unrelated_pairs():
    rotated = rotate(np.random.default_rng(1).normal(size=(1000, 64)), seed=0)
    codes = BinaryCodes.of(rotated[:500])
    is_candidate = (
        codes.estimates(rotated[500:]) >= 0.93 - codes.margins(0.93, 1e-6)[:, None]
    )
    assert codes.bits.shape == (500, 8) and is_candidate.mean() < 1e-4
    quantized = RoundedVectors.of(rotated[500:], seed=0)
    min_estimates = 0.93 - codes.margins(0.93, 1e-6, quantized.steps.max())
    assert (
        codes.estimates(quantized.restored()) >= min_estimates[:, None]
    ).mean() < 1e-4


def test_per_row_cost_grows_slowly_with_rows_per_label():
    assert EmbeddingDedupConfig().bucketing(5_000) == (1, 0)
    num_tables, num_planes = EmbeddingDedupConfig().bucketing(10**9)
    assert (
        num_tables < 200 and 10**9 / 2**num_planes <= EmbeddingDedupConfig().block_rows
    )


@pytest.mark.parametrize(
    ("plan", "spread", "tables"),
    [
        (EmbeddingDedupConfig(block_rows=100), 0.28, 1),
        (EmbeddingDedupConfig(0.995, block_rows=24, max_anchors=20), 0.07, 7),
    ],
    ids=["tiles", "buckets and tiles"],
)
def test_edge_counts_and_groups_match_brute_force(spark, plan, spread, tables):
    rows = make_clustered_rows(spread)
    assert plan.bucketing(280)[0] == tables
    groups_df = embedding_duplicate_groups(
        with_conflicting_columns(make_df(spark, EMBEDDING_SCHEMA, rows)), plan
    )
    assert values(groups_df) == brute_force_duplicate_groups(rows, plan.threshold)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)] + [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
    ]
    rows += [
        (14, [1.0, 1.0, 0.0], 1),
        (20, [3e38, 3e38], 1),
        (21, [1e-44, 1e-44], 1),
        (21, [1e-44, 1e-44], 1),
    ]
    groups_df = embedding_duplicate_groups(
        make_df(spark, EMBEDDING_SCHEMA, [*rows, (None, [1.0, 1.0], 1)])
    )
    assert values(groups_df) == [
        *((n, 0, n, True) for n in range(15)),
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert embedding_duplicate_groups(make_df(spark, EMBEDDING_SCHEMA, [])).isEmpty()
