"""Near-duplicate embedding detection using binary quantization and exact cosine verification.

Each vector is randomly rotated and quantized to one sign bit per dimension plus a correction factor
(Gao and Long, "RaBitQ", 2024). This gives an unbiased estimate of its inner product with any other
vector, and a confidence bound. Only pairs whose upper bound reaches the threshold are verified.

Exact duplicates are collapsed first. Vectors close to the same sampled anchor form a clique, whose
links are counted without pairwise comparison. All other pairs are searched in tiles, after large
labels are bucketed with random-hyperplane locality-sensitive hashing (LSH). Each tile is screened
using five bits per dimension, and full vectors are joined back only for the candidate rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import UnionFind, connected_components
from tillbook.llm.tables import (
    Materializer,
    deduplicate_by_id,
    scratch_tables,
    deterministic_uniform,
    is_valid_vector,
)
from tillbook.llm.tasks import Batches, equal_value_slices, map_batches, map_groups
from tillbook.llm.tiles import TILE_KEY, to_matrix, iter_strips, assign_tiles
from tillbook.operators.joins import allow_skew_split
from tillbook.sources.storage import materialize

QUANTIZED_SCHEMA = (
    "vec_id long, cohort long, copies long, embedding array<double>, code binary, correction float,"
    " levels binary, step float, buckets array<long>, anchor long"
)
SCREENING_COLUMNS = ("vec_id", "code", "correction", "levels", "step")

# Zero maps to the midpoint of the 4-bit range, 0 to 15.
QUANTIZATION_ZERO_POINT = 7.5

# High enough that a cluster the size of a block almost certainly contains an anchor.
ANCHORS_PER_BLOCK = 8


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Vectors are linked when their cosine similarity is at least ``threshold``. LSH bucketing and
    screening each miss a pair at the threshold with probability at most ``miss_rate``, and more
    similar pairs far less often. A block has about ``block_rows`` vectors, which bounds task memory.
    At most ``max_anchors`` vectors are broadcast as anchors, which save work without affecting results.
    """

    threshold: float = 0.93
    miss_rate: float = 1e-6
    block_rows: int = 2048
    max_anchors: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def bucketing(self, rows: int) -> tuple[int, int]:
        """Return the number of LSH tables and hyperplanes per table that minimize row replication across tiles."""
        collision_prob = 1 - math.acos(self.threshold) / math.pi

        def count_required_tables(num_planes: int) -> int:
            miss_prob = 1 - collision_prob**num_planes
            return math.ceil(math.log(self.miss_rate, miss_prob)) if miss_prob else 1

        num_planes = min(
            range(48),
            key=lambda n: count_required_tables(n)
            * math.ceil(rows / 2**n / self.block_rows),
        )
        return count_required_tables(num_planes), num_planes


@dataclass(frozen=True)
class BinaryCodes:
    """Sign bits of rotated unit vectors, and each vector's cosine similarity to its quantized form."""

    bits: np.ndarray
    corrections: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray) -> "BinaryCodes":
        corrections = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        return cls(np.packbits(rotated > 0, axis=1), corrections.astype(np.float32))

    def __getitem__(self, rows: np.ndarray) -> "BinaryCodes":
        return BinaryCodes(self.bits[rows], self.corrections[rows])

    def estimates(self, rotated: np.ndarray) -> np.ndarray:
        """Return unbiased cosine similarity estimates between each encoded vector and each row of ``rotated``."""
        signs = np.unpackbits(self.bits, axis=1).astype(np.float32) * 2 - 1
        return (
            signs / (math.sqrt(signs.shape[1]) * self.corrections[:, None]) @ rotated.T
        )

    def margins(self, cosine: float, miss_rate: float, step: float = 0.0) -> np.ndarray:
        """Return bounds on the underestimate of a true ``cosine``, exceeded with probability at most ``miss_rate``.

        The error is one coordinate of a random unit vector, scaled by the components of the binary code
        and the query vector that are orthogonal to the encoded vector. If the query was quantized with
        a step size of at most ``step``, Hoeffding's bound on the rounding error is included.
        """
        code_variance = (
            np.maximum(self.corrections**-2 - 1, 0)
            * (1 - cosine**2)
            / (8 * self.bits.shape[1] - 1)
        )
        rounding_variance = (step / 2 / self.corrections) ** 2
        return (
            np.sqrt(-2 * math.log(miss_rate) * (code_variance + rounding_variance))
            + 1e-4
        )


@dataclass(frozen=True)
class RoundedVectors:
    """Rotated vectors quantized to four bits per dimension. Stochastic rounding keeps estimates unbiased."""

    levels: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray, seed: int) -> "RoundedVectors":
        steps = np.abs(rotated).max(axis=1) / QUANTIZATION_ZERO_POINT
        (rng,) = np.random.default_rng(seed).spawn(1)
        levels = np.floor(
            rotated / steps[:, None]
            + QUANTIZATION_ZERO_POINT
            + rng.random(rotated.shape[1])
        )
        high_nibbles, low_nibbles = np.hsplit(levels.clip(0, 15).astype(np.uint8), 2)
        return cls(high_nibbles << 4 | low_nibbles, steps)

    def restored(self) -> np.ndarray:
        levels = np.hstack([self.levels >> 4, self.levels & 15]).astype(np.float32)
        return (levels - QUANTIZATION_ZERO_POINT) * self.steps[:, None]


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """L2-normalize and randomly rotate non-zero vectors, padding the dimension to a multiple of 64."""
    return (
        _l2_normalize(vectors) @ _random_rotation_matrix(vectors.shape[1], seed)
    ).astype(np.float32)


def embedding_duplicate_groups(
    embeddings: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Group near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    ``component_id`` is the smallest id in the connected component, and that vector is the one kept.
    Only vectors with the same ``label`` and dimension are compared. A vector has no links if its label
    is null, or if its ``embedding`` is null, empty, all zeros or contains a null or non-finite value.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    Empty input produces empty output.
    """
    vectors = deduplicate_by_id(
        embeddings.select(F.col("vec_id").cast("long"), "label", "embedding"), "vec_id"
    )
    is_comparable = (
        F.isnotnull("label")
        & is_valid_vector("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    with scratch_tables(embeddings.sparkSession, "embeddings") as store:
        distinct_vectors = store(
            vectors.filter(is_comparable)
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("cohort", F.xxhash64("label", F.size("embedding")))
        )
        links = store(_find_links(distinct_vectors, config, store))
        components = connected_components(links.select("first_id", "root"), store).toDF(
            "first_id", "component"
        )
        duplicates = (
            distinct_vectors.join(
                links.groupBy("first_id").agg(F.sum("links").alias("links")),
                "first_id",
                "left",
            )
            .join(components, "first_id", "left")
            .filter("copies > 1 OR links > 0")
        )
        return materialize(
            vectors.join(duplicates, ["label", "embedding"], "left")
            .selectExpr(
                "vec_id",
                "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
                "coalesce(component, first_id, vec_id) AS component_id",
            )
            .withColumn("kept", F.expr("vec_id = component_id"))
        )


def _find_links(
    distinct_vectors: DataFrame, config: EmbeddingDedupConfig, store: Materializer
) -> DataFrame:
    """Return each vector's link count and local root id for every clique or tile in which it has links."""
    vectors = distinct_vectors.selectExpr(
        "first_id AS vec_id", "cohort", "copies", "embedding"
    )
    sample_key = deterministic_uniform("vec_id", F.lit(config.seed))
    sample_rate = min(
        ANCHORS_PER_BLOCK / config.block_rows,
        config.max_anchors / max(1, distinct_vectors.count()),
    )
    anchors = (
        vectors.filter(sample_key < sample_rate)
        .orderBy(sample_key)
        .limit(config.max_anchors)
    )
    anchors = distinct_vectors.sparkSession.sparkContext.broadcast(anchors.toArrow())
    vectors = vectors.join(
        allow_skew_split(vectors.groupBy("cohort").count()), "cohort"
    )
    quantized = store(
        map_batches(
            vectors,
            lambda batches: _quantize_batches(batches, anchors.value, config),
            QUANTIZED_SCHEMA,
        )
    )

    # Safe to broadcast: there is at most one clique per anchor.
    clique_sizes = F.broadcast(
        quantized.groupBy("anchor").agg(F.sum("copies").alias("size"))
    )
    clique_links = quantized.join(clique_sizes, "anchor").selectExpr(
        "vec_id", "size - copies", "anchor"
    )
    return _links_between_cliques(quantized, config).union(clique_links)


def _links_between_cliques(
    quantized: DataFrame, config: EmbeddingDedupConfig
) -> DataFrame:
    """Screen tiles on their codes, then verify the candidate pairs. Vectors outside a clique are singleton groups."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        tile, is_candidate = tile.sort_by("vec_id"), np.zeros(len(tile), bool)
        for left, right, _ in _find_candidate_pairs(tile, config):
            is_candidate[left] = is_candidate[right] = True
        return tile.filter(is_candidate)

    bucket_key = ["cohort", "table", "bucket"]
    group = F.coalesce("anchor", "vec_id").alias("group")
    bucketed = quantized.select(
        *SCREENING_COLUMNS,
        "cohort",
        group,
        F.posexplode("buckets").alias("table", "bucket")
    )
    tiles = assign_tiles(bucketed, bucket_key, "vec_id", F.lit(1), config.block_rows)
    candidates = (
        map_groups(
            tiles,
            [*bucket_key, *TILE_KEY],
            filter_candidates,
            tiles.schema.simpleString(),
        )
        .join(quantized.select("vec_id", "copies", "embedding", "buckets"), "vec_id")
        .withColumn("earlier_buckets", F.expr("slice(buckets, 1, table)"))
        .drop("buckets")
    )
    schema = "first_id long, links long, root long"
    return map_groups(
        candidates,
        [*bucket_key, *TILE_KEY],
        lambda tile: _verify_tile_pairs(tile.sort_by("vec_id"), config),
        schema,
    )


def _quantize_batches(
    batches: Batches, anchors: pa.Table, config: EmbeddingDedupConfig
) -> Batches:
    for batch in batches:
        batch = batch.sort_by("cohort")
        for cohort in (
            batch[run] for run in equal_value_slices(batch["cohort"].to_numpy())
        ):
            rotated = rotate(to_matrix(cohort["embedding"]), config.seed)
            codes, rounded = BinaryCodes.of(rotated), RoundedVectors.of(
                rotated, config.seed
            )
            num_tables, num_planes = config.bucketing(cohort["count"][0].as_py())
            normals = np.random.default_rng([config.seed, num_planes]).normal(
                size=(num_tables, rotated.shape[1], num_planes)
            )
            buckets = np.stack(
                [
                    (rotated @ table > 0) @ (1 << np.arange(num_planes))
                    for table in normals
                ],
                axis=1,
            )
            yield pa.record_batch(
                {
                    **{name: cohort[name] for name in ("vec_id", "cohort", "copies")},
                    "embedding": pc.cast(cohort["embedding"], pa.list_(pa.float64())),
                    "code": [bits.tobytes() for bits in codes.bits],
                    "correction": codes.corrections,
                    "levels": [levels.tobytes() for levels in rounded.levels],
                    "step": rounded.steps,
                    "buckets": list(buckets),
                    "anchor": _assign_anchors(cohort, anchors, config),
                }
            )


def _assign_anchors(
    cohort: pa.RecordBatch, anchors: pa.Table, config: EmbeddingDedupConfig
) -> pa.Array:
    """Assign each vector the first anchor within half the threshold angle. Vectors sharing an anchor form a clique."""
    anchors = anchors.filter(pc.equal(anchors["cohort"], cohort["cohort"][0]))
    if not len(anchors):
        return pa.nulls(len(cohort), pa.int64())
    cosines = (
        _l2_normalize(to_matrix(cohort["embedding"]))
        @ _l2_normalize(to_matrix(anchors["embedding"])).T
    )
    is_close = cosines > math.cos(math.acos(config.threshold) / 2) + 1e-9
    return pa.array(
        anchors["vec_id"].to_numpy()[is_close.argmax(axis=1)],
        mask=~is_close.any(axis=1),
    )


def _find_candidate_pairs(
    tile: pa.Table, config: EmbeddingDedupConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left and right row indices, and a mask of the pairs whose upper bound reaches the threshold."""

    def to_byte_matrix(column: str) -> np.ndarray:
        return np.frombuffer(b"".join(tile[column].to_pylist()), np.uint8).reshape(
            len(tile), -1
        )

    codes = BinaryCodes(to_byte_matrix("code"), tile["correction"].to_numpy())
    rounded = RoundedVectors(to_byte_matrix("levels"), tile["step"].to_numpy())
    dequantized = rounded.restored()
    min_estimates = config.threshold - codes.margins(
        config.threshold, config.miss_rate, rounded.steps.max()
    )
    for left, right, pair_mask in iter_strips(tile):
        pair_mask &= (
            codes[left].estimates(dequantized[right]) >= min_estimates[left, None]
        )
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        yield left[row_mask], right[column_mask], pair_mask[
            np.ix_(row_mask, column_mask)
        ]


def _verify_tile_pairs(tile: pa.Table, config: EmbeddingDedupConfig) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    earlier_buckets = to_matrix(tile["earlier_buckets"])
    vectors = _rescale_rows(to_matrix(tile["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    link_counts = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    for left, right, pair_mask in _find_candidate_pairs(tile, config):
        # Skip pairs that share a bucket in an earlier hash table to avoid double counting.
        for buckets in earlier_buckets.T:
            pair_mask &= buckets[left, None] != buckets[right]
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        is_linked = pair_mask & (cosines >= config.threshold)
        link_counts[left] += is_linked @ copies[right]
        link_counts[right] += copies[left] @ is_linked
        row, column = np.nonzero(is_linked)
        union_find.link(left[row], right[column])
    return pa.table(
        {"first_id": ids, "links": link_counts, "root": ids[union_find.roots]}
    ).filter(link_counts > 0)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, which is exact and prevents overflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


@lru_cache(maxsize=4)
def _random_rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    """Sample a uniformly distributed matrix with orthonormal rows."""
    padded_dimensions = 64 * math.ceil(dimensions / 64)
    q, r = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(padded_dimensions, dimensions))
    )
    return (q * np.sign(np.diag(r))).T
