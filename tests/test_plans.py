"""Tests for the query plan properties that determine whether a job scales to large, skewed tables."""

import re
from itertools import takewhile

import pytest
from pyspark.sql import DataFrame

from tillbook.models.books import open_books
from tillbook.registry import QUERIES

# These queries write tables eagerly, so the DataFrame they return only reads those tables back.
WRITE_QUERIES = {
    name for name, query in QUERIES.items() if "target" in query.__annotations__
}


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return session


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_tables(df: DataFrame) -> list[str]:
    return sorted(re.findall(r"raw_(\w+)\.parquet", get_physical_plan(df)))


def find_unsplittable_join_keys(plan: str) -> set[str]:
    """Return the first left key of each sort-merge join with an input not fed directly by a shuffle."""
    nodes = [
        (len(line) - len(line.lstrip(" :+-")), line.lstrip(" :+-"))
        for line in plan.splitlines()
    ]
    join_keys = set()
    for index, (depth, node) in enumerate(nodes):
        if join_match := re.match(r"SortMergeJoin \[(\w+)", node):
            descendants = list(
                takewhile(lambda entry: entry[0] > depth, nodes[index + 1 :])
            )
            join_inputs = [
                descendants[i + 1][1] if child.startswith("Sort [") else child
                for i, (child_depth, child) in enumerate(descendants)
                if child_depth == descendants[0][0]
            ]
            if not all(join_input.startswith("Exchange") for join_input in join_inputs):
                join_keys.add(join_match.group(1))
    return join_keys


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - WRITE_QUERIES))
def test_plan_scales_to_large_and_skewed_data(large, data_dir, name):
    plan = get_physical_plan(QUERIES[name](large, data_dir / "sf0.001"))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
    # The only forced broadcast has at most one row per partition.
    assert all("_slice" in join for join in re.findall("BroadcastHashJoin.*", plan))
    # The subscription ID is unique, so a join on it cannot be skewed.
    assert find_unsplittable_join_keys(plan) <= {"global_subscription_id"}


def test_unused_lookup_tables_are_not_scanned(large, data_dir):
    books = open_books(large, data_dir / "sf0.001")
    assert get_scanned_tables(books.ledger.select("event_type")) == ["transactions"]
    assert get_scanned_tables(QUERIES["payment_method_activity"](large, books)) == [
        "payment_methods",
        "transactions",
    ]
    assert get_scanned_tables(QUERIES["royalties_report"](large, books)) == [
        "campaigns",
        "price_plans",
        "products",
        "subscriptions",
        "transactions",
    ]


def test_predicate_pushdown_and_column_pruning_apply_before_shuffle(large, data_dir):
    events_df = open_books(large, data_dir / "sf0.001").events
    recent_refunds_df = events_df.where(
        "event_type = 'REFUNDED' AND created >= '2024-12-01'"
    ).select("user_id")
    after_shuffle, before_shuffle = get_physical_plan(recent_refunds_df).split(
        "Exchange"
    )
    assert "REFUNDED" not in after_shuffle
    assert "GreaterThanOrEqual(record.transaction.created" in before_shuffle
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)
    assert (
        "merchantAccount" not in before_shuffle and "components" not in before_shuffle
    )


@pytest.mark.parametrize(
    ("name", "table", "conditions"),
    [
        ("subscriptions_in_grace", "subscriptions", ["= ACTIVE", "nextRenewalDate <"]),
        ("suspected_test_subscriptions", "subscriptions", ["= ACTIVE", "= EMEA"]),
        ("renewals_at_risk", "subscriptions", ["= ACTIVE", "nextRenewalDate >="]),
        ("test_users", "users", ["qa7probe"]),
        ("unflagged_test_users", "users", ["qa7probe", "isnull("]),
    ],
)
def test_subscription_and_user_filters_are_pushed_down_to_scan(
    large, data_dir, name, table, conditions
):
    (scan,) = re.findall(
        rf"FileScan.*raw_{table}\.parquet",
        get_physical_plan(QUERIES[name](large, data_dir / "sf0.001")),
    )
    assert all(condition in scan for condition in conditions)


@pytest.mark.parametrize("name", ["transaction_lookup", "payment_events_flat"])
def test_transactions_are_scanned_once(large, data_dir, name):
    assert (
        get_scanned_tables(QUERIES[name](large, data_dir / "sf0.001")).count(
            "transactions"
        )
        == 1
    )


def test_skew_join_splits_hot_key_in_both_ledger_joins(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    ledger_df = open_books(session, data_dir / "sf0.1").ledger
    aggregated_df = ledger_df.groupBy("funding_source", "origin").agg(
        {"provider_reference": "max"}
    )
    aggregated_df.collect()
    final_plan = get_physical_plan(aggregated_df).split("Initial Plan")[0]
    skew_join_keys = re.findall(r"Join\(skew=true\) \[(\w+)#", final_plan)
    assert skew_join_keys == ["source_reference", "payment_method_id"]


def test_duplicate_charge_evidence_reuses_charges_exchange(spark, data_dir):
    evidence_df = QUERIES["duplicate_charge_evidence"](spark, data_dir / "sf0.01")
    evidence_df.collect()
    assert re.search(
        r"ReusedExchange \[[^]]*provider_reference#", get_physical_plan(evidence_df)
    )


@pytest.mark.parametrize("name", ["duplicate_charges", "duplicate_charge_evidence"])
def test_charges_and_refunds_share_one_scan(spark, data_dir, name):
    findings_df = QUERIES[name](spark, data_dir / "sf0.01")
    findings_df.collect()
    assert (
        len(
            re.findall(
                "FileScan.*record#[0-9]+.transaction",
                get_physical_plan(findings_df).split("Initial Plan")[0],
            )
        )
        == 1
    )
