"""Tests for top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.corpus import with_conflicting_columns
from tests.records import make_df, values
from tillbook.llm.top_k import SortedLists, iter_top_k_rows, quantize, top_k_search

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
MATRICES = arrays(
    float, st.tuples(st.integers(1, 30), st.just(3)), elements=st.integers(-3, 3)
)


def get_top_k_pairs(
    sorted_lists: SortedLists, queries: np.ndarray, k: int
) -> list[tuple]:
    return sorted(
        pair
        for batch in iter_top_k_rows(sorted_lists, queries, k)
        for pair in zip(*batch)
    )


@given(MATRICES, MATRICES, st.integers(1, 6))
@settings(deadline=None)
def test_pruned_search_returns_top_k_and_breaks_ties_by_lowest_index(
    vectors, queries, k
):
    top_k_indices = np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :k]
    expected = [
        (query, row) for query, rows in enumerate(top_k_indices) for row in sorted(rows)
    ]
    assert get_top_k_pairs(SortedLists(vectors), queries, k) == expected


def test_scan_stops_early_when_unseen_rows_cannot_reach_top_k():
    vectors = np.random.default_rng(0).integers(-5, 6, (1000, 4)).astype(float)
    vectors[[7, 400]] = [[90, -90, 90, 90], [80, -80, 80, 80]]
    sorted_lists = SortedLists(vectors)
    assert get_top_k_pairs(sorted_lists, np.array([[1.0, -2, 1, 3]]), 2) == [
        (0, 7),
        (0, 400),
    ]
    assert sorted_lists.unread == 500


@pytest.mark.parametrize(
    "magnitude", [1 / 256, 2**20], ids=["many ties", "beyond doubles"]
)
def test_ranking_is_exact_across_shards_and_blocks(spark, magnitude):
    int_vectors = np.random.default_rng(0).integers(-2, 3, (120, 5))
    rows = [
        (n - 20, (vector * magnitude).tolist()) for n, vector in enumerate(int_vectors)
    ]
    vectors_df = quantize(
        with_conflicting_columns(make_df(spark, EMBEDDING_SCHEMA, rows + rows[:30]))
    )
    result_df = top_k_search(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        k=4,
        shard_rows=32,
        block_rows=5,
    )
    scores = (int_vectors @ int_vectors.T * int(256 * magnitude) ** 2).tolist()
    assert values(result_df) == [
        (query - 20, rank, neighbor - 20, -score)
        for query in range(0, 120, 10)
        for rank, (score, neighbor) in enumerate(
            sorted((-scores[query][n], n) for n in range(120) if n != query)[:4], 1
        )
    ]


@pytest.mark.parametrize("shard_rows", [3, 100])
def test_large_magnitude_vectors_are_ranked_exactly_and_only_overflowing_scores_are_null(
    spark, shard_rows
):
    embeddings = [
        [1.0, 0.5],
        [0.25, -1.0],
        [-0.5, 0.0],
        [1 / 256, 0.0],
        [-1 / 256, 0.0],
        [2.0**24, 0.0],
        [0.0, -(2.0**30)],
        [2.0**54, 1.0],
        [2.0**54, 2.0],
        [2.0**54, 3.0],
        [-(2.0**55), 0.0],
    ]
    vectors_df = quantize(make_df(spark, EMBEDDING_SCHEMA, list(enumerate(embeddings))))
    int_vectors = np.array(
        [[math.floor(256 * x) for x in embedding] for embedding in embeddings], object
    )
    assert values(top_k_search(vectors_df, vectors_df, k=8, shard_rows=shard_rows)) == [
        (query, rank, neighbor, -score if -(2**63) <= -score < 2**63 else None)
        for query, scores in enumerate(int_vectors @ int_vectors.T)
        for rank, (score, neighbor) in enumerate(
            sorted((-x, n) for n, x in enumerate(scores) if n != query)[:8], 1
        )
    ]


def test_invalid_vectors_are_excluded(spark):
    invalid_embeddings = [None, [1.0, None], [math.nan], [-math.inf], [3e38]]
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, -1.0]),
        (None, [1.0]),
        *enumerate(invalid_embeddings, 4),
    ]
    vectors_df = quantize(make_df(spark, EMBEDDING_SCHEMA, rows))
    assert values(top_k_search(vectors_df.filter("vec_id % 4 = 0"), vectors_df)) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 3, 256),
        (0, 3, 2, 0),
    ]
    assert (
        top_k_search(vectors_df, vectors_df.limit(0)).isEmpty()
        and top_k_search(vectors_df.limit(0), vectors_df).isEmpty()
    )
