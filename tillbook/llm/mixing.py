"""Weighted sampling of sources into a data mixture, using only DataFrame functions.

Each source's target word count is met with zero or more full epochs plus a partial epoch. In each
epoch, documents are hashed into blocks. The blocks needed to reach the target form the source's
quota. A splitting tree distributes the quotas across shards, and each shard is shuffled
independently. No task has to process an entire source, so sources can be arbitrarily large.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.splitting_tree import assign_slots_to_shards
from tillbook.llm.tables import Materializer, scratch_tables, add_exclusive_prefix_sum
from tillbook.llm.words import word_count
from tillbook.operators.joins import can_broadcast, allow_skew_split
from tillbook.sources.storage import materialize

Weights = Mapping[str | None, float] | Sequence[float]
"""A mapping of source name to weight (unlisted sources get 0), or a sequence of weights cycled over the
sources sorted by name, nulls last."""


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling and sharding settings for a data mixture.

    The word budget is ``volume`` times the corpus word count, split across sources by ``weights``.
    Each source is capped at ``max_passes`` epochs, and any shortfall is redistributed to the others.
    Blocks hold about ``block_documents`` documents. The output has at least ``min_shards`` shards,
    each with up to roughly ``shard_words`` words.
    """

    weights: Weights
    volume: float = 1.0
    max_passes: int = 2
    block_documents: int = 64
    min_shards: int = 64
    shard_words: int = 32_000_000
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0:
            raise ValueError(
                "there must be weights, and neither they nor the volume may be negative"
            )


@dataclass(frozen=True)
class Mixture:
    """A sampled data mixture.

    ``documents`` holds each ``doc_id`` and ``source`` with its ``size`` in words, plus the source's
    ``source_size`` and ``target``. ``sources`` holds each source's number of full epochs and blocks
    per epoch. ``slots`` maps each block to its shard.
    """

    documents: DataFrame
    sources: DataFrame
    slots: DataFrame
    plan: MixtureConfig

    @property
    def draws(self) -> DataFrame:
        """One row of ``doc_id``, ``source`` and ``size`` for each time a document is sampled.

        Each row also has its zero-based ``epoch``, its ``shard`` and its sort key within the shard (``lot``).
        """
        return _explode_epochs(
            self.documents.select("doc_id", "source", "size"),
            self.sources,
            self.slots,
            self.plan,
        )

    def usage(self) -> DataFrame:
        """Return ``documents`` with sampled word counts (``taken``) and each draw's shard and position (``places``)."""
        position = (
            F.row_number().over(
                Window.partitionBy("shard").orderBy("lot", "doc_id", "source")
            )
            - 1
        )
        placements = (
            self.draws.withColumn("position", position)
            .groupBy(_document_join_key().alias("document"))
            .agg(
                F.sort_array(F.collect_list(F.struct("shard", "position"))).alias(
                    "places"
                )
            )
        )
        return (
            self.documents.withColumn("document", _document_join_key())
            .join(placements, "document", "left")
            .withColumn("places", F.coalesce("places", F.array()))
            .selectExpr(
                "doc_id",
                "size",
                "source_size",
                "target",
                "size * size(places) AS taken",
                "source",
                "places",
            )
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per draw, partitioned by shard and in randomized order.

        ``docs`` must be the data the mixture was sampled from. If the block assignments are small enough to
        broadcast, shards are assigned map-side and texts are shuffled only once. Otherwise, rows are first
        joined to their draws.
        """
        rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
        if can_broadcast(docs.sparkSession, self.sources.count() + self.slots.count()):
            sampled_rows = _explode_epochs(
                rows, F.broadcast(self.sources), F.broadcast(self.slots), self.plan
            )
        else:
            draws = self.draws.select(
                _document_join_key().alias("document"), "shard", "lot"
            )
            sampled_rows = rows.select(
                _document_join_key().alias("document"), "row"
            ).join(draws, "document")
        return (
            sampled_rows.repartition("shard")
            .sortWithinPartitions("shard", "lot")
            .select("row.*")
        )


def sample_mixture(docs: DataFrame, config: MixtureConfig) -> Mixture:
    """Sample whole documents from rows of ``doc_id``, ``source`` and ``text`` to meet each source's target.

    Each source's sampled word count is within half a document of its target. The sample depends only
    on the data and the seed, not on row order or partitioning.

    A null source is treated as a separate source, and null text counts as zero words. Rows with the same
    id and source (null-safe) form one document: their word counts are summed and they are sampled
    together. Other columns are ignored. Empty input gives an empty mixture.
    """
    with scratch_tables(docs.sparkSession, "mixing") as store:
        documents = store(
            docs.groupBy("doc_id", "source").agg(
                F.sum(word_count("text")).alias("size")
            )
        )
        sources = _assign_source_weights(documents, config.weights, store)
        num_sources, total_words = sources.agg(
            F.count("*"), F.zeroifnull(F.sum("source_size"))
        ).first()
        sources = _with_targets(sources, config.volume * total_words, config)
        documents = documents.withColumn("source_key", F.struct("source")).join(
            sources, "source_key"
        )

        partial_epoch = store(_sample_partial_epoch(documents, sources, config, store))
        last_blocks = partial_epoch.groupBy("source_no").agg(
            F.max("block").alias("last")
        )
        quotas = sources.join(last_blocks, "source_no", "left").selectExpr(
            "source_no", "passes * blocks + coalesce(last + 1, 0) AS quota"
        )
        num_shards = max(
            config.min_shards,
            math.ceil(config.volume * total_words / config.shard_words),
        )
        partial_slots = partial_epoch.join(sources, "source_no").selectExpr(
            "source_no", "passes * blocks + block AS slot", "passed_over"
        )
        # Store as a scratch table before materializing so that Spark has size statistics for it.
        slots = store(
            assign_slots_to_shards(quotas, num_sources, num_shards, config.seed).join(
                partial_slots, ["source_no", "slot"], "left"
            )
        )
        return Mixture(
            documents=materialize(
                documents.select("doc_id", "source", "size", "source_size", "target")
            ),
            sources=materialize(
                sources.select("source_key", "source_no", "passes", "blocks")
            ),
            slots=materialize(slots),
            plan=config,
        )


def _explode_epochs(
    df: DataFrame, sources: DataFrame, slots: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Emit each row once per epoch it is sampled in, adding ``epoch``, ``shard`` and the sort key ``lot``."""
    return (
        df.withColumn("source_key", F.struct("source"))
        .join(sources, "source_key")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "passes")))
        .withColumn("lot", _permutation_key(F.col("epoch"), config))
        .withColumn("slot", F.expr("epoch * blocks + pmod(lot, blocks)"))
        .join(slots, ["source_no", "slot"])
        .filter("epoch < passes OR NOT array_contains(passed_over, lot)")
        .select(*df.columns, "epoch", "shard", F.xxhash64("lot").alias("lot"))
    )


def _document_join_key() -> Column:
    """Build a null-safe join key. Structs match even when the id or source is null."""
    return F.struct("doc_id", "source")


def _permutation_key(epoch: Column, config: MixtureConfig) -> Column:
    """Build the seeded hash that orders documents within an epoch."""
    return F.xxhash64(F.lit(config.seed), epoch.cast("long"), "doc_id", "source")


def _assign_source_weights(
    documents: DataFrame, weights: Weights, store: Materializer
) -> DataFrame:
    sizes = documents.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = add_exclusive_prefix_sum(
        sizes, [], [F.asc_nulls_last("source")], F.lit(1), "source_no", store
    )
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    else:
        weight = F.get(
            F.lit(list(map(float, weights))),
            (F.col("source_no") % len(weights)).cast("int"),
        )
    return store(
        sources.withColumns({"weight": weight, "source_key": F.struct("source")}).drop(
            "source"
        )
    )


def _with_targets(
    sources: DataFrame, word_budget: float, config: MixtureConfig
) -> DataFrame:
    """Add each source's ``target``, full epochs (``passes``), remaining words (``rest``) and ``blocks`` per epoch.

    Uses water-filling: words per unit of weight increase until the shortfall from capped sources is redistributed.
    """
    max_words = F.col("source_size") * config.max_passes
    scale = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * scale >= max_words)
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_scale = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            break
        scale = next_scale
    return (
        sources.withColumn(
            "target", F.least(F.col("weight") * scale, max_words.cast("double"))
        )
        .withColumn("passes", F.expr("floor(target / greatest(source_size, 1))"))
        .withColumn("rest", F.expr("bigint(round(target - passes * source_size))"))
        .withColumn("blocks", F.ceil(F.col("documents") / config.block_documents))
    )


def _sample_partial_epoch(
    documents: DataFrame, sources: DataFrame, config: MixtureConfig, store: Materializer
) -> DataFrame:
    """Select the blocks for each source's partial epoch.

    Blocks are selected in order until they cover the remaining target. In the last block, a document is
    included if it fits, or if the overshoot is smaller than the unavoidable shortfall from skipping it.
    ``passed_over`` lists the permutation keys of the skipped documents.
    """
    candidates = documents.filter("rest > 0").withColumn(
        "lot", _permutation_key(F.col("passes"), config)
    )
    candidates = candidates.select(
        "source_no", F.pmod("lot", "blocks").alias("block"), "lot", "size"
    )
    block_sizes = candidates.groupBy("source_no", "block").agg(
        F.sum("size").alias("words")
    )
    selected_blocks = (
        add_exclusive_prefix_sum(
            block_sizes, ["source_no"], ["block"], F.col("words"), "earlier", store
        )
        .join(sources.select("source_no", "rest"), "source_no")
        .selectExpr("source_no", "block", "words", "rest - earlier AS room")
        .filter("room > 0")
    )
    skipped_keys_expr = """aggregate(
        members,
        named_struct('room', room, 'ahead', words, 'lots', CAST(array() AS array<long>)),
        (s, d) -> if(
            d.size <= s.room OR d.size - s.room < s.room - (s.ahead - d.size),
            named_struct('room', s.room - d.size, 'ahead', s.ahead - d.size, 'lots', s.lots),
            named_struct('room', s.room, 'ahead', s.ahead - d.size, 'lots', array_append(s.lots, d.lot))),
        s -> s.lots) AS passed_over"""
    partial_blocks = (
        candidates.join(
            allow_skew_split(selected_blocks.filter("room < words")),
            ["source_no", "block"],
        )
        .groupBy("source_no", "block", "room", "words")
        .agg(F.sort_array(F.collect_list(F.struct("lot", "size"))).alias("members"))
        .selectExpr("source_no", "block", skipped_keys_expr)
    )
    return partial_blocks.union(
        selected_blocks.filter("room >= words").select("source_no", "block", F.array())
    )
