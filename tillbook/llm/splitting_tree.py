"""Allocate exact block quotas to shards using a tree of multivariate hypergeometric draws, in SQL.

Each node holds a range of shards and a block count per source. The left child samples its share of
those blocks without replacement, and the right child gets the rest. At the leaves, every block is
assigned, shard sizes are balanced, and each shard's source mix has the same distribution as under a
global random shuffle, even though only counts are processed.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import deterministic_uniform

# Each node is a single row, so larger source sets are split across several trees, each spanning all shards.
SOURCES_PER_TREE = 256

LEVELS_PER_STAGE = 8

# Outcomes more than this many standard deviations from the mean have negligible probability in double precision.
MAX_STD_DEVIATIONS = 10


def assign_slots_to_shards(
    quotas: DataFrame, sources: int, shards: int, seed: int
) -> DataFrame:
    """Return a (``source_no``, ``slot``, ``shard``) row for each slot in ``[0, quota)`` of each source.

    ``source_no`` is a zero-based index below ``sources``. Within each tree, the shards' block counts
    differ by at most one, and each shard gets one contiguous range of each source's slots.
    """
    num_trees = max(1, math.ceil(sources / SOURCES_PER_TREE))
    allocation = F.expr(
        "named_struct('source_no', source_no, 'first', 0L, 'blocks', bigint(quota))"
    )
    nodes = (
        quotas.groupBy((F.col("source_no") % num_trees).alias("tree"))
        .agg(F.sort_array(F.collect_list(allocation)).alias("shares"))
        .withColumns(
            {"low": F.lit(0).cast("long"), "width": F.lit(shards).cast("long")}
        )
    )
    num_partitions = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for level in range((shards - 1).bit_length()):
        if level and level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(num_partitions, "tree", "low")
        nodes = _split_nodes(nodes, seed)
    return (
        nodes.select(
            ((F.col("low") + F.col("tree")) % shards).alias("shard"), F.inline("shares")
        )
        .filter("blocks > 0")
        .selectExpr(
            "source_no", "explode(sequence(first, first + blocks - 1)) AS slot", "shard"
        )
    )


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample the success count in ``draws`` draws without replacement from ``total`` items.

    ``successes`` is the number of successes in the population. Each outcome's log weight is computed
    from the previous one, and the Gumbel-max trick selects an exact sample. The noise is derived from
    a hash of ``key``, so the result is deterministic.
    """
    failures = total - successes
    mean = successes / F.greatest(total, F.lit(1)) * draws
    max_deviation = MAX_STD_DEVIATIONS * (
        F.sqrt(F.least(successes, failures, draws)) / 2 + 1
    )
    lower_bound = F.greatest(F.lit(0), draws - failures, F.floor(mean - max_deviation))
    upper_bound = F.least(successes, draws, F.ceil(mean + max_deviation))

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        return F.struct(
            log_weight.alias("weight"),
            F.struct(score.alias("noisy"), outcome.alias("outcome")).alias("best"),
        )

    def update_state(acc: Column, k: Column) -> Column:
        score = acc["weight"] - F.log(-F.log(deterministic_uniform(key, k)))
        best = F.greatest(
            acc["best"], F.struct(score.alias("noisy"), k.alias("outcome"))
        )
        pmf_ratio = (successes - k) / (k + 1) * (draws - k) / (failures - draws + k + 1)
        return F.struct(
            (acc["weight"] + F.log(pmf_ratio)).alias("weight"), best.alias("best")
        )

    init_state = make_state(F.lit(0.0), F.lit(-math.inf), lower_bound.cast("long"))
    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        init_state,
        update_state,
        lambda acc: acc["best"]["outcome"],
    )


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Replace each node with its two children. A single-shard node's left child is empty and is dropped."""

    def sample_source(acc: Column, allocation: Column) -> Column:
        key = F.xxhash64(F.lit(seed), "low", "width", allocation["source_no"])
        sampled_count = sample_hypergeometric(
            allocation["blocks"], acc["total"], acc["draws"], key
        )
        # Wrap the sample in a one-element array so it is evaluated once despite being used twice.
        next_state = F.transform(
            F.array(sampled_count),
            lambda n: _sampling_state(
                acc["total"] - allocation["blocks"],
                acc["draws"] - n,
                F.array_append(acc["drawn"], n),
            ),
        )
        return next_state[0]

    left_blocks = F.expr("total DIV width * half + total % width * half DIV width")
    init_state = _sampling_state(
        F.col("total"), left_blocks, F.array().cast("array<long>")
    )
    children_sql = """array(
        named_struct('low', low, 'width', half, 'shares', zip_with(shares, drawn, (s, n) ->
            named_struct('source_no', s.source_no, 'first', s.first, 'blocks', n))),
        named_struct('low', low + half, 'width', width - half, 'shares', zip_with(shares, drawn, (s, n) ->
            named_struct('source_no', s.source_no, 'first', s.first + n, 'blocks', s.blocks - n))))"""
    return (
        nodes.selectExpr(
            "*",
            "width DIV 2 AS half",
            "aggregate(shares, 0L, (n, s) -> n + s.blocks) AS total",
        )
        .withColumn(
            "drawn",
            F.aggregate("shares", init_state, sample_source, lambda acc: acc["drawn"]),
        )
        .selectExpr("tree", f"inline({children_sql})")
        .filter("width > 0")
    )


def _sampling_state(total: Column, draws: Column, sampled_counts: Column) -> Column:
    return F.struct(
        total.alias("total"), draws.alias("draws"), sampled_counts.alias("drawn")
    )
