"""Test mixture targets, quotas and the splitting tree's shard distribution."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_rows,
    read_sample_rows,
    words_of,
)
from tests.records import make_df, values
from tillbook.llm import queries, splitting_tree
from tillbook.llm.mixing import MixtureConfig, sample_mixture
from tillbook.llm.splitting_tree import assign_slots_to_shards, sample_hypergeometric
from tillbook.session import session_settings


def reference_targets(sizes: dict, weights: dict, volume: float) -> dict:
    capped = set()
    while True:
        remaining_words = volume * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        remaining_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: (
                2 * sizes[s]
                if s in capped
                else remaining_words * weights[s] / remaining_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(
        successes: int, population: int, draws: int, num_samples: int
    ) -> list[int]:
        params = (F.lit(value).cast("long") for value in (successes, population, draws))
        return values(
            spark.range(num_samples).select(
                sample_hypergeometric(*params, F.col("id")).alias("n")
            ),
            "n",
        )

    observed_counts = Counter(draw_samples(7, 12, 8, 20_000))
    expected_pmf = {
        k: math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(3, 8)
    }
    assert {k: n / 20_000 for k, n in observed_counts.items()} == pytest.approx(
        expected_pmf, abs=0.012
    )
    samples = draw_samples(30_000, 100_000, 50_000, 500)
    assert np.mean(samples) == pytest.approx(15_000, abs=12) and np.std(
        samples
    ) == pytest.approx(72.5, rel=0.12)
    assert draw_samples(0, 0, 0, 1) + draw_samples(4, 4, 3, 1) + draw_samples(
        0, 9, 3, 1
    ) == [0, 3, 0]


def test_tree_assigns_each_block_once_and_balances_shards(spark):
    quotas = {0: 5000, 1: 0, 2: 1, 3: 2500, 4: 2502}
    slots = values(
        assign_slots_to_shards(
            make_df(spark, "source_no long, quota long", quotas.items()),
            5,
            shards=300,
            seed=1,
        )
    )
    assert [slot[:2] for slot in slots] == [
        (source, n) for source, quota in quotas.items() for n in range(quota)
    ]
    shard_sizes = Counter(shard for *_, shard in slots)
    assert set(shard_sizes) == set(range(300)) and set(shard_sizes.values()) == {33, 34}
    # A full shuffle would give the largest source's per-shard counts a standard deviation of about sqrt(33 / 4).
    largest_source_counts = Counter(shard for source, _, shard in slots if source == 0)
    assert np.std(list(largest_source_counts.values())) == pytest.approx(2.9, rel=0.15)


def test_many_sources_are_split_across_multiple_trees(spark, monkeypatch):
    monkeypatch.setattr(splitting_tree, "SOURCES_PER_TREE", 4)
    slots = values(
        assign_slots_to_shards(
            spark.range(12).selectExpr("id AS source_no", "id AS quota"),
            12,
            shards=3,
            seed=0,
        )
    )
    assert [slot[:2] for slot in slots] == [
        (source, n) for source in range(12) for n in range(source)
    ]
    assert np.ptp(list(Counter(shard for *_, shard in slots).values())) <= 3


def test_default_mixture_meets_targets(spark, data_dir):
    docs = {doc["doc_id"]: doc for doc in read_sample_rows(data_dir, "documents")}
    mixture_rows = collect_rows(queries.source_mix(spark, str(data_dir / "sf0.01")))
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in mixture_rows:
        assert row["size"] == len(words_of(docs[row["doc_id"]]["text"]))
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = reference_targets(
        source_sizes, dict(zip(sorted(source_sizes), [5, 2, 1] * 7)), 1.5
    )
    assert len(mixture_rows) == len(docs)
    assert {row["source"]: row["target"] for row in mixture_rows} == pytest.approx(
        targets
    )
    assert {row["source"]: row["source_size"] for row in mixture_rows} == source_sizes
    assert sampled_sizes == pytest.approx(targets, rel=0.02)

    positions_by_shard = defaultdict(list)
    for placement in (placement for row in mixture_rows for placement in row["places"]):
        positions_by_shard[placement["shard"]].append(placement["position"])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_mixture_is_independent_of_partitioning_with_edge_cases_and_skew(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randint(1, 9), "en", "hot" if n % 3 else "é") for n in range(300)
    ]
    rows += [(300 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", "en", None),
        (400, "not wanted", "en", "other"),
        (401, "", "en", "empty"),
        rows[0],
    ]
    docs = documents(spark, rows)
    config = MixtureConfig(
        {"hot": 1, "é": 3, None: 1, "empty": 1},
        volume=1.0,
        block_documents=8,
        min_shards=3,
    )
    mixture = sample_mixture(docs, config)
    assert values(mixture.draws) == values(
        sample_mixture(docs.repartition(5), config).draws
    )

    mixed_df = mixture.rows(docs)
    assert mixed_df.columns == docs.columns
    source_sizes, sampled_sizes = Counter(), Counter()
    for word_counts, df in ((source_sizes, docs), (sampled_sizes, mixed_df)):
        for source, text in values(df, "source", "text"):
            word_counts[source] += len(words_of(text))
    targets = reference_targets(source_sizes, {"other": 0, **config.weights}, 1.0)
    assert {source: sampled_sizes[source] for source in source_sizes} == pytest.approx(
        targets, abs=5
    )
    assert (
        values(mixed_df.filter("doc_id IS NULL OR doc_id = 0"), "doc_id")
        == [None] * 2 + [0] * 4
    )


def test_sharding_uses_one_shuffle_and_matches_non_broadcast_result(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    mixture = sample_mixture(
        docs, MixtureConfig([5, 2, 1], volume=1.5, block_documents=8, min_shards=4)
    )
    mixed_df = mixture.rows(docs)
    assert (
        mixed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert values(mixture.rows(docs)) == values(mixed_df)
    assert values(mixed_df, "doc_id") == values(mixture.draws, "doc_id")


def test_empty_input_yields_empty_mixture(spark):
    assert (
        sample_mixture(documents(spark, []), MixtureConfig([1], min_shards=2))
        .usage()
        .isEmpty()
    )
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({"a": -1})
