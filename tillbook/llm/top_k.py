"""Exact top-k search by inner product, with no-random-access aggregation over sorted lists.

Implements NRA from Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware"
(2001). Candidates are partitioned into shards and queries into blocks. For each (block, shard) pair,
each dimension is a sorted list, and the lists are scanned until score bounds determine the top k.
Spark merges the per-shard results, so neither side is ever broadcast or collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.tables import deduplicate_by_id, is_valid_vector
from tillbook.llm.tasks import map_groups

# Number of queries whose bounds are computed together and that share one set of remaining candidates.
QUERY_BATCH_SIZE = 64

# The inner product is stored as carry * 2**64 + score, so values that overflow 64 bits still rank exactly.
TOP_K_SCHEMA = "query_id long, vec_id long, carry decimal(38, 0), score long"


def quantize(embeddings_df: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component x of ``embedding`` to floor(scale * x).

    Drops vectors that are null, contain a null or non-finite component, or contain a component that
    overflows 64 bits after scaling.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fits_int64 = F.forall(scaled, lambda x: (x >= -(2.0**63)) & (x < 2.0**63))
    return embeddings_df.filter(is_valid_vector("embedding") & fits_int64).select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def top_k_search(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 5,
    shard_rows: int = 4096,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by :func:`quantize`. Candidates with the query's own id
    are excluded, and ties are broken by the smaller id. If there are fewer than ``k`` candidates, all
    are returned. Shorter vectors are zero-padded. Rows with a null id are dropped, rows are deduplicated
    by id, and other columns are ignored. An empty input produces an empty result. An inner product
    that overflows 64 bits is ranked exactly but has a null score.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_blocks = max(1, math.ceil(queries_df.count() / block_rows))
    num_shards = max(1, math.ceil(candidates_df.count() / shard_rows))

    def assign_cells(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return deduplicate_by_id(df.select("vec_id", "vector"), "vec_id").select(
            "*",
            F.lit(bucket_col == "block").alias("is_query"),
            F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
            .cast("int")
            .alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
        )

    grid_df = assign_cells(
        queries_df, "block", num_blocks, "shard", num_shards
    ).unionByName(assign_cells(candidates_df, "shard", num_shards, "block", num_blocks))
    matches_df = map_groups(
        grid_df, ["block", "shard"], lambda cell: _search_cell(cell, k), TOP_K_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("carry"), F.desc("score"), "vec_id"
        )
    )
    score = F.when(F.col("carry") == 0, F.col("score"))
    return matches_df.select(
        "query_id", rank.alias("rank"), "vec_id", score.alias("score")
    ).filter(F.col("rank") <= k)


class SortedLists:
    """One sorted list per dimension, scanned inwards from both ends.

    Positive weights need the highest values first and negative weights the lowest, so scanning both
    ends serves all queries at once. Unread entries are bounded by the values at the two cursors.
    """

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(vectors, axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self._low, self._high = 0, len(vectors)
        self._seen = np.zeros_like(vectors)
        self._unseen = np.ones_like(vectors)

    @property
    def unread(self) -> int:
        return max(0, self._high - self._low)

    def read_on(self) -> None:
        """Advance both cursors to read half of the remaining entries in each list."""
        step = math.ceil(self.unread / 4)
        for chunk in (
            slice(self._low, self._low + step),
            slice(self._high - step, self._high),
        ):
            np.put_along_axis(
                self._seen, self._rows[chunk], self._values[chunk], axis=0
            )
            np.put_along_axis(self._unseen, self._rows[chunk], 0, axis=0)
        self._low, self._high = self._low + step, self._high - step

    def bounds(
        self, queries: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each (query, row) pair, given the entries read so far."""
        partial_scores = queries @ self._seen[rows].T
        if not self.unread:
            return partial_scores, partial_scores
        extremes = (
            queries * self._values[self._low],
            queries * self._values[self._high - 1],
        )
        unseen = self._unseen[rows].T
        return (
            partial_scores + np.minimum(*extremes) @ unseen,
            partial_scores + np.maximum(*extremes) @ unseen,
        )


@dataclass(frozen=True)
class _QueryBatch:
    queries: np.ndarray
    rows: np.ndarray


def iter_top_k_rows(
    lists: SortedLists, queries: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query indices and the indices of their top ``k`` rows as soon as the results are final.

    A row is pruned once its upper bound falls below the k-th highest lower bound, and a query is
    finished when only k rows remain. The row index is encoded in the least significant digit of each
    bound, so ties resolve to the earlier row and cannot delay termination.
    """
    num_rows = lists.unread
    k = min(k, num_rows)
    batches = [
        _QueryBatch(query_indices, np.arange(num_rows))
        for query_indices in np.array_split(
            np.arange(len(queries)), math.ceil(len(queries) / QUERY_BATCH_SIZE)
        )
    ]
    while batches:
        lists.read_on()
        pending_batches = []
        for batch in batches:
            lower, upper = (
                x * num_rows - batch.rows
                for x in lists.bounds(queries[batch.queries], batch.rows)
            )
            is_candidate = upper >= np.partition(lower, -k, axis=1)[:, [-k]]
            is_finished = is_candidate.sum(axis=1) == k
            query_idx, row_idx = np.nonzero(is_candidate[is_finished])
            yield batch.queries[is_finished][query_idx], batch.rows[row_idx]
            if not is_finished.all():
                remaining = is_candidate[~is_finished].any(axis=0)
                pending_batches.append(
                    _QueryBatch(batch.queries[~is_finished], batch.rows[remaining])
                )
        batches = pending_batches


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    cell = cell.sort_by("vec_id")
    ids = cell["vec_id"].to_numpy()
    is_query = cell["is_query"].to_numpy()
    vectors = _to_padded_matrix(cell["vector"])
    # Bounds are exact in float64 for typical vectors. Only pairs with a large-magnitude vector need Python integers.
    is_large = (
        np.abs(vectors, dtype=np.float64).max(axis=1, initial=0) ** 2 + 1
    ) * vectors.size >= 2.0**52
    matches = [np.empty((3, 0), np.int64)]
    for large_query, large_candidate in product((False, True), repeat=2):
        masks = is_query & (is_large == large_query), ~is_query & (
            is_large == large_candidate
        )
        if not all(mask.any() for mask in masks):
            continue
        bound_dtype, score_dtype = (
            (object, object)
            if large_query or large_candidate
            else (np.float64, np.int64)
        )
        queries, candidates = (vectors[mask].astype(bound_dtype) for mask in masks)
        query_ids, candidate_ids = (ids[mask] for mask in masks)
        # Fetch k + 1 rows because one may be a self-match. Full scores are computed only for these rows.
        for query_idx, row_idx in iter_top_k_rows(
            SortedLists(candidates), queries, k + 1
        ):
            scores = (
                (queries[query_idx] * candidates[row_idx])
                .sum(axis=1)
                .astype(score_dtype)
            )
            matches.append(
                np.stack([query_ids[query_idx], candidate_ids[row_idx], scores])
            )
    matches = np.hstack(matches)
    return _build_top_k_table(*matches[:, matches[0] != matches[1]])


def _build_top_k_table(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    carries = np.zeros(len(scores), np.int64)
    if scores.dtype == object:
        carries = (scores + 2**63) >> 64
        scores = scores - (carries << 64)
    query_ids, vec_ids, scores = (
        column.astype(np.int64) for column in (query_ids, vec_ids, scores)
    )
    carries = pa.array(carries.tolist(), pa.decimal128(38, 0))
    return pa.table(
        {"query_id": query_ids, "vec_id": vec_ids, "carry": carries, "score": scores}
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert integer vectors to a matrix, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
