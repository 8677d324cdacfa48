"""Tests for the balance and stability of the shard lookup table, and for assigning rows to shards."""

from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_rows, read_sample_rows
from tests.records import values
from tillbook.llm import queries
from tillbook.llm.sharding import ShardTable, assign_shards, write_shards

SHARD_NAMES = [f"s{number}" for number in range(20)]


def test_slots_are_balanced_and_independent_of_shard_order():
    table = ShardTable.fill(SHARD_NAMES, 5003)
    assert set(Counter(table.owners).values()) == {250, 251}
    assert table == ShardTable.fill(reversed(SHARD_NAMES), 5003)


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(ShardTable.fill({"small": 1, "large": 3}, 1009).owners)
    assert slot_counts == pytest.approx(
        {"small": 1009 / 4, "large": 1009 * 3 / 4}, abs=1
    )


def test_adding_or_removing_a_shard_reassigns_few_slots():
    table = ShardTable.fill(SHARD_NAMES)
    assert (
        1 / 20 - 1e-4
        < table.share_moved(ShardTable.fill(SHARD_NAMES[1:]))
        < 1 / 20 + 0.01
    )
    assert (
        1 / 21 - 1e-4
        < table.share_moved(ShardTable.fill([*SHARD_NAMES, "new"]))
        < 1 / 21 + 0.01
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [([], 7), (["a"], 9), (SHARD_NAMES, 19), ({"a": 0}, 7)]
)
def test_rejects_invalid_table_config(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, slots)


def test_edge_case_rows_are_assigned_without_a_shuffle(spark):
    table = ShardTable.fill(SHARD_NAMES, 211)
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "again"), (None, "a"), (None, "b")]
    )
    sharded_df = assign_shards(docs_df, table)
    assert (
        "Exchange hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )
    assert values(sharded_df, "doc_id", "text", "`a.b`") == values(
        docs_df, "doc_id", "text", "`a.b`"
    )
    assignments = set(values(sharded_df, "doc_id", "slot", "shard"))
    assert len(assignments) == len(EDGE_CASE_TEXTS) + 1 and all(
        table.owners[slot] == shard for _, slot, shard in assignments
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(
        documents(spark, []),
        ShardTable.fill(SHARD_NAMES, 211),
        str(tmp_path / "shards"),
    ).isEmpty()


def test_every_document_is_written_in_full_to_its_assigned_shard(spark, data_dir):
    shard_by_slot = ShardTable.fill(queries.SHARD_NAMES).owners
    rows = collect_rows(queries.document_shards(spark, str(data_dir / "sf0.01")))
    expected_sizes = sorted(
        (doc["doc_id"], len(doc["text"].encode()))
        for doc in read_sample_rows(data_dir, "documents")
    )
    assert sorted((row["doc_id"], row["text_bytes"]) for row in rows) == expected_sizes
    assert all(shard_by_slot[row["slot"]] == row["shard"] for row in rows)
