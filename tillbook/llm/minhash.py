"""Near-duplicate texts, found by b-bit MinHash and confirmed on their full shingle sets.

Signatures keep the lowest bits of each minimum (Li and König, "b-Bit Minwise Hashing", 2010).
Documents that share a band are candidates, the signatures' estimate discards the hopeless ones,
and only the rest have their texts compared. Large groups of copies cost linear work:

1. Documents with equal sets are reduced to one.
2. Each member of a bucket is compared with the bucket's smallest id, which joins most near copies.
3. Where a passage that many documents share crowds a bucket, those with too much text of their own
   to be linked with anything there are taken out.
4. Buckets that still hold several groups are searched in tiles, for links between groups only.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import UnionFind, connected_components
from tillbook.llm.key_filter import KeyFilter
from tillbook.llm.tables import Materializer, scratch_tables
from tillbook.llm.tasks import (
    Batches,
    byte_slices,
    map_batches,
    map_groups,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from tillbook.llm.tiles import TILE_KEY, to_matrix, iter_strips, assign_tiles
from tillbook.llm.words import Words
from tillbook.operators.joins import allow_skew_split
from tillbook.operators.ranking import deduplicate
from tillbook.sources.storage import materialize

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature array<long>, bands array<long>"

# The shingles of this much text stay in the processor's cache while they are permuted.
SKETCH_BYTES = 1 << 20

# In a block, a document counts for its shingles and this many more.
DOCUMENT_OVERHEAD = 1_000


@dataclass(frozen=True)
class MinHashConfig:
    """What counts as a near copy, and how it is searched for.

    Texts are linked when the Jaccard similarity of their sets of ``shingle_words`` consecutive words
    is at least ``percent``. A pair just at that similarity is lost with a chance of ``miss_rate`` at
    most in the bands, and again in the estimate; closer pairs far more rarely. A signature keeps
    ``bits`` of each of ``minima`` minima.

    ``block_load`` bounds a task's memory, and a bucket with more than ``crowd`` groups is thinned
    before it is searched. Neither changes a result.
    """

    percent: int = 80
    shingle_words: int = 5
    minima: int = 256
    bits: int = 2
    band_rows: int = 6
    miss_rate: float = 1e-6
    block_load: int = 1_000_000
    crowd: int = 10_000
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")
        if self.bits not in (1, 2, 4, 8) or self.minima * self.bits % 64:
            raise ValueError(
                "a signature must fill 64-bit words with fields of 1, 2, 4 or 8 bits"
            )

    @cached_property
    def bands(self) -> int:
        band_missed = 1 - (self.percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_rate, band_missed)) if band_missed else 1

    @cached_property
    def least_estimate(self) -> float:
        """The estimate below which a true link falls with a chance of ``miss_rate`` at most."""
        differs = (1 - self.percent / 100) * (1 - 0.5**self.bits)
        mismatches = 0
        chance = covered = (1 - differs) ** self.minima
        while covered < 1 - self.miss_rate and mismatches < self.minima:
            chance *= (
                (self.minima - mismatches) / (mismatches + 1) * differs / (1 - differs)
            )
            covered = covered + chance
            mismatches = mismatches + 1
        return self._corrected(mismatches + 0.5)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The Jaccard similarity that packed signatures suggest. Their words run along the last axis."""
        unequal = (left ^ right).view(np.uint64)
        different = reduce(np.bitwise_or, (unequal >> n for n in range(self.bits)))
        return self._corrected(
            np.bitwise_count(different & self._lowest_bits).sum(axis=-1)
        )

    def estimate_column(self, left: str, right: str) -> Column:
        """:meth:`estimate` for two columns of signatures."""

        def mismatches(a: Column, b: Column) -> Column:
            shifted = (F.shiftright(a.bitwiseXOR(b), n) for n in range(self.bits))
            different = reduce(lambda x, y: x.bitwiseOR(y), shifted)
            return F.bit_count(
                different.bitwiseAND(int(self._lowest_bits.view(np.int64)))
            )

        return self._corrected(
            F.aggregate(
                F.zip_with(left, right, mismatches), F.lit(0), lambda n, m: n + m
            )
        )

    def links(self, shared, left_size, right_size):
        """Whether sets of these sizes, with ``shared`` elements in common, are similar enough."""
        return (shared > 0) & (
            100 * shared >= self.percent * (left_size + right_size - shared)
        )

    @property
    def _lowest_bits(self) -> np.uint64:
        """A word in which the lowest bit of every field is set."""
        return np.uint64((2**64 - 1) // (2**self.bits - 1))

    def _corrected(self, mismatches):
        """Different minima still agree in their low bits by chance, once in 2^bits."""
        return 1 - mismatches / (self.minima * (1 - 0.5**self.bits))


def near_duplicate_groups(
    docs: DataFrame, plan: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """For each row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    The component is the smallest id reachable by links, and that document is the one kept. Case is
    ignored in A-Z. A text with too few words has them all as its one shingle; a null text or one
    without words has none and links with nothing. Neither does a row without an id, which has a
    null component and is kept. Rows that share an id are one document, linked through any of its
    texts, and each is returned. Other columns are ignored, and no rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with scratch_tables(docs.sparkSession, "minhash") as store:
        sketches = store(
            map_batches(
                docs, lambda batches: _compute_sketches(batches, plan), SKETCH_SCHEMA
            )
        )
        linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        first_copy = F.min(
            F.struct("doc_id", "n_shingles", "signature", "bands")
        ).alias("first")
        distinct = store(
            linkable.groupBy("digest").agg(first_copy).select("digest", "first.*")
        )
        copies = (
            linkable.join(distinct.selectExpr("digest", "doc_id AS other"), "digest")
            .filter("doc_id != other")
            .select("doc_id", "other")
        )
        links = store(
            copies.union(
                _find_near_duplicate_links(docs, distinct.drop("digest"), plan, store)
            )
        )
        components = connected_components(links, store).toDF("doc_id", "component")
        return materialize(
            sketches.join(components, "doc_id", "left")
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
            )
            .withColumn("kept", F.expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, plan: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """The rows that :func:`near_duplicate_groups` keeps, with all their columns.

    Of rows that are equal in id and text, one stays. Only the rows whose id may be dropped or
    repeated are shuffled; the others pass straight through.
    """
    by_id = near_duplicate_groups(docs, plan).groupBy("doc_id", "kept").count()
    affected = materialize(by_id.filter("NOT kept OR count > 1").drop("count"))
    suspects = KeyFilter.of(affected, "doc_id")
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("content"), F.struct("*").alias("row")
    )
    kept = suspects.perhaps_listed(rows).join(
        affected.filter("NOT kept"), "doc_id", "left_anti"
    )
    return suspects.not_listed(docs).union(
        deduplicate(kept, ["doc_id", "content"]).select("row.*")
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Each text's distinct shingles, as sorted 64-bit hashes."""
    sets = []
    for part in byte_slices(texts, SKETCH_BYTES):
        words = Words.of(texts[part])
        spellings = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
        # Zeros after each text complete the one shingle of a text that is too short.
        starts = lengths_to_offsets(words.lengths + shingle_words)
        stream = np.zeros(starts[-1], np.uint64)
        stream[concat_ranges(starts[:-1], words.lengths)] = word_hashes[words.codes]
        shingles = _hash_rows(
            np.lib.stride_tricks.sliding_window_view(stream, shingle_words)
        )
        counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
        for start, number in zip(starts.tolist(), counts.tolist()):
            hashes = np.sort(shingles[start : start + number])
            sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
    return sets


def compute_signatures_and_bands(
    sets: list[np.ndarray], plan: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """For each set, its packed low bits and its band keys. Those of an empty set mean nothing."""
    filled = [hashes if len(hashes) else np.zeros(1, np.uint64) for hashes in sets]
    values = (np.concatenate(filled) >> 32).astype(np.uint32)
    starts = lengths_to_offsets([len(hashes) for hashes in filled])[:-1]
    banded = plan.bands * plan.band_rows
    # The values are hashes already, so multiplying by an odd number is permutation enough.
    factors = (
        np.random.default_rng(plan.seed).integers(
            0, 2**32, max(plan.minima, banded), np.uint32
        )
        | 1
    )
    minima = np.stack(
        [np.minimum.reduceat(values * factor, starts) for factor in factors], axis=1
    )
    # The low bits of a product ignore the high bits of its factors, so those are folded in.
    minima = (minima ^ (minima >> 8) ^ (minima >> 16)).astype(np.uint64)

    fields = (minima[:, : plan.minima] & (2**plan.bits - 1)).reshape(
        len(sets), -1, 64 // plan.bits
    )
    signatures = np.bitwise_or.reduce(
        fields << np.arange(0, 64, plan.bits, dtype=np.uint64), axis=2
    )
    bands = _hash_rows(
        minima[:, :banded].reshape(len(sets), plan.bands, plan.band_rows)
    )
    return signatures.view(np.int64), bands.view(np.int64)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """One 64-bit hash of the numbers along the last axis, in their order."""
    hashes = np.zeros(rows.shape[:-1], np.uint64)
    for place in range(rows.shape[-1]):
        hashes += rows[..., place]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
    return hashes


def _compute_sketches(batches: Batches, plan: MinHashConfig) -> Batches:
    for batch in slice_batches(batches, "text", SKETCH_BYTES):
        sets = compute_shingle_sets(batch["text"], plan.shingle_words)
        signatures, bands = compute_signatures_and_bands(sets, plan)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(hashes) for hashes in sets],
                "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                "signature": list(signatures),
                "bands": list(bands),
            }
        )


def _find_near_duplicate_links(
    docs: DataFrame, sketches: DataFrame, plan: MinHashConfig, store: Materializer
) -> DataFrame:
    """Enough confirmed links between documents with distinct sets to connect every component."""
    banded = sketches.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = store(
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    members = store(
        KeyFilter.of(shared, "bucket").perhaps_listed(banded).join(shared, "bucket")
    )
    pivots = store(
        members.groupBy("doc_id").agg(F.collect_set("pivot").alias("pivots"))
    )
    candidates = store(_with_sketch_and_text(pivots, sketches, docs))

    groups = connected_components(store(_find_pivot_links(candidates, plan)), store)
    grouped = (
        members.select("bucket", "doc_id")
        .join(candidates.drop("text", "pivots"), "doc_id")
        .join(groups.toDF("doc_id", "group"), "doc_id", "left")
        .withColumn("band", F.array_position("bands", F.col("bucket")).cast("int"))
        .filter("band > 0")
        .withColumn("group", F.coalesce("group", "doc_id"))
        .withColumn("earlier_bands", F.expr("slice(bands, 1, band - 1)"))
        .drop("bands")
    )
    texts = candidates.select("doc_id", "text")
    return groups.union(
        _links_between_groups(
            prune_large_buckets(store(grouped), texts, plan, store), texts, plan
        )
    )


def _with_sketch_and_text(
    candidates: DataFrame, sketches: DataFrame, docs: DataFrame
) -> DataFrame:
    """Fetch what is needed to compare the candidates. Most texts share no bucket and are never shuffled."""
    wanted = KeyFilter.of(candidates, "doc_id")
    fetched = (
        candidates.join(wanted.perhaps_listed(sketches), "doc_id")
        .join(wanted.perhaps_listed(docs), "doc_id")
        .withColumn("content", F.xxhash64("text", "bands"))
    )
    return deduplicate(fetched, ["doc_id", "content"]).drop("content")


def _find_pivot_links(candidates: DataFrame, plan: MinHashConfig) -> DataFrame:
    """The confirmed links between each document and the smallest id of each of its buckets."""

    def confirmed(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            sides = (
                compute_shingle_sets(batch[side], plan.shingle_words)
                for side in ("text", "pivot_text")
            )
            linked = [
                plan.links(
                    len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)
                )
                for a, b in zip(*sides)
            ]
            yield batch.select(["doc_id", "pivot"]).filter(linked)

    pivots = candidates.selectExpr(
        "doc_id AS pivot", "signature AS pivot_signature", "text AS pivot_text"
    )
    promising = (
        candidates.select("doc_id", "signature", F.explode("pivots").alias("pivot"))
        .filter("doc_id != pivot")
        .join(pivots, "pivot")
        .filter(
            plan.estimate_column("signature", "pivot_signature") >= plan.least_estimate
        )
        .select("doc_id", "pivot", "pivot_text")
        .join(candidates.select("doc_id", "text"), "doc_id")
    )
    return map_batches(promising, confirmed, "doc_id long, pivot long")


def prune_large_buckets(
    members: DataFrame, texts: DataFrame, plan: MinHashConfig, store: Materializer
) -> DataFrame:
    """The bucket ``members``, without those of crowded buckets that cannot be linked to another group there.

    A link needs ``percent`` of a document's shingles to occur in the other document. So a document
    is ruled out if not even all other groups of the crowds together hold that many.
    """

    def list_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            sets = [
                hashes.view(np.int64)
                for hashes in compute_shingle_sets(batch["text"], plan.shingle_words)
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "group": batch["group"], "shingles": sets}
            )

    crowded = store(
        members.filter("doc_id = group")
        .groupBy("bucket")
        .count()
        .filter(F.col("count") > plan.crowd)
    )
    if crowded.isEmpty():
        return members
    in_crowds = members.join(crowded, "bucket", "left_semi")
    documents = in_crowds.select("doc_id", "group").distinct().join(texts, "doc_id")
    shingles = store(
        map_batches(
            documents, list_shingles, "doc_id long, group long, shingles array<long>"
        )
    )
    shingles = shingles.select(
        "doc_id", "group", F.explode("shingles").alias("shingle")
    )
    common = (
        shingles.groupBy("shingle")
        .agg((F.min("group") < F.max("group")).alias("is_common"))
        .filter("is_common")
    )
    shared = (
        shingles.join(allow_skew_split(common), "shingle", "left_semi")
        .groupBy("doc_id")
        .count()
    )
    hopeful = in_crowds.join(shared, "doc_id").filter(
        100 * F.col("count") >= plan.percent * F.col("n_shingles")
    )
    return store(
        members.join(crowded, "bucket", "left_anti").unionByName(hopeful.drop("count"))
    )


def _links_between_groups(
    members: DataFrame, texts: DataFrame, plan: MinHashConfig
) -> DataFrame:
    """The confirmed links between groups that meet in a bucket.

    Tiles are searched on signatures first, and texts are fetched only for the documents that have a
    promising partner there.
    """

    def shortlist(tile: pa.Table) -> pa.Table:
        involved = np.zeros(len(tile), bool)
        for position, partners in _find_candidate_pairs(tile, plan):
            involved[position] = involved[partners] = True
        return tile.filter(involved)

    tiles = assign_tiles(
        members,
        ["bucket", "band"],
        "doc_id",
        F.col("n_shingles") + DOCUMENT_OVERHEAD,
        plan.block_load,
    )
    keys = ["bucket", "band", *TILE_KEY]
    shortlisted = map_groups(tiles, keys, shortlist, tiles.schema.simpleString())
    return map_groups(
        shortlisted.join(texts, "doc_id"),
        keys,
        lambda tile: _verify_tile_pairs(tile, plan),
        "node long, other long",
    )


def _find_candidate_pairs(
    tile: pa.Table, plan: MinHashConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Positions in a tile, each with those of other groups that it may be linked to.

    A pair that shares an earlier band is left to that band's bucket, so it is examined once.
    """
    signatures = to_matrix(tile["signature"])
    earlier = to_matrix(tile["earlier_bands"])
    sizes = tile["n_shingles"].to_numpy()
    for left, right, wanted in iter_strips(tile):
        wanted &= plan.links(
            np.minimum(sizes[left, None], sizes[right]), sizes[left, None], sizes[right]
        )
        row, column = np.nonzero(wanted)
        wanted[row, column] = (
            plan.estimate(signatures[left[row]], signatures[right[column]])
            >= plan.least_estimate
        )
        for row in np.flatnonzero(wanted.any(axis=1)):
            partners = right[wanted[row]]
            partners = partners[(earlier[partners] != earlier[left[row]]).all(axis=1)]
            if len(partners):
                yield left[row], partners


def _verify_tile_pairs(tile: pa.Table, plan: MinHashConfig) -> pa.Table:
    sets = compute_shingle_sets(tile["text"].combine_chunks(), plan.shingle_words)
    sizes = np.array([len(hashes) for hashes in sets])
    starts = lengths_to_offsets(sizes)
    shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    last_holder = np.full(len(shingles), -1)
    names, groups = np.unique(tile["group"].to_numpy(), return_inverse=True)
    forest = UnionFind(len(names))
    for position, partners in _find_candidate_pairs(tile, plan):
        partners = partners[
            forest.roots[groups[partners]] != forest.roots[groups[position]]
        ]
        last_holder[codes[starts[position] : starts[position + 1]]] = position
        held = (
            last_holder[codes[concat_ranges(starts[partners], sizes[partners])]]
            == position
        )
        shared = np.diff(lengths_to_offsets(held)[lengths_to_offsets(sizes[partners])])
        linked = partners[plan.links(shared, sizes[position], sizes[partners])]
        forest.link(np.full(len(linked), groups[position]), groups[linked])
    return pa.table({"node": names, "other": names[forest.roots]})
