"""Tests for helpers shared across operators, and for queries that have a SQL equivalent."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import reference_components, words_of
from tests.records import make_df, values
from tillbook.llm import queries
from tillbook.llm.components import UnionFind, connected_components
from tillbook.llm.tables import scratch_tables, add_exclusive_prefix_sum
from tillbook.llm.tasks import byte_slices
from tillbook.llm.tiles import TILE_KEY, iter_strips, assign_tiles
from tillbook.llm.words import Words
from tillbook.sql_equivalents import load_sql_equivalents


@pytest.mark.parametrize(
    "name",
    ["text_duplicates", "embedding_duplicates", "nearest_vectors", "page_archive"],
)
def test_query_matches_sql(spark, data_dir, name):
    input_dir = data_dir / "sf0.01"
    expected = run_sql(
        load_sql_equivalents()[name], input_dir, ["documents", "embeddings", "pages"]
    )
    assert_same_rows(getattr(queries, name)(spark, str(input_dir)), expected)


@given(st.lists(st.none() | st.text("aBÉ \t\n\x0b\x1c\x85\xa0😀")))
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(texts, pa.string()))
    assert words.distinct.take(words.codes).to_pylist() == [
        word for text in texts for word in words_of(text)
    ]
    assert words.lengths.tolist() == [len(words_of(text)) for text in texts]


def test_byte_slices_never_split_a_text():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "fgh", "ijklm"])
    assert [texts[row_slice].to_pylist() for row_slice in byte_slices(texts, 4)] == [
        ["abc", None, "x" * 50],
        ["", "de", "fgh"],
        ["ijklm"],
    ]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_find_root_is_smallest_node_in_component(edges):
    union_find = UnionFind(20)
    for batch in (edges[::2], edges[1::2]):
        union_find.link(*np.array(batch, int).reshape(-1, 2).T)
    assert dict(enumerate(union_find.roots)) == reference_components(range(20), edges)


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_handles_chains_stars_and_loops(spark, links_per_task):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    shuffled = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(-5, 40)),
        *pairwise(shuffled),
        *((299, n) for n in range(200, 299)),
        (7, 7),
        (2, 1),
    ]
    with scratch_tables(session, "test") as store:
        actual = dict(
            values(
                connected_components(
                    make_df(session, "a long, b long", edges), store, links_per_task
                )
            )
        )
    assert actual == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_every_cross_group_pair_is_compared_in_exactly_one_tile(spark):
    df = spark.range(900).selectExpr("id", "0 AS bucket", "least(id, 300) AS group")
    tiles = (
        assign_tiles(df, ["bucket"], "id", F.lit(1), block_load=150)
        .toPandas()
        .groupby(list(TILE_KEY))
    )
    pair_counts = Counter()
    for _, tile in tiles:
        ids = tile["id"].to_numpy()
        for left, right, mask in iter_strips(pa.table(tile)):
            pair_counts.update(
                tuple(sorted((ids[left[a]], ids[right[b]])))
                for a, b in np.argwhere(mask)
            )
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(range(900), 2) if a < 300
    )
    # The two mixed-group blocks pair with themselves, each other and the large group's
    # four blocks. Those four are never paired with one another.
    assert len(tiles) == 3 + 2 * 4 and tiles.size().max() < 350


def test_prefix_sum_carries_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr(
        "if(id % 5 = 0, id % 4, 9) AS source", "id", "id % 7 AS words"
    )
    expected_sum = F.sum("words").over(
        Window.partitionBy("source").orderBy("id")
    ) - F.col("words")
    with scratch_tables(session, "test") as store:
        result_df = add_exclusive_prefix_sum(
            df, ["source"], ["id"], F.col("words"), "earlier", store
        )
        assert_same_rows(result_df, df.withColumn("earlier", expected_sum))
