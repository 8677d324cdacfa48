"""Tests that bound each job's shuffle volume, relative to one shuffle of all payment events."""

import pytest

from tests.records import make_df, values
from tests.traffic import measure_shuffle_bytes
from tillbook.models.books import Books, open_books
from tillbook.operators.bundles import (
    BUCKET_COLUMN,
    bucket_and_deduplicate,
    count_by_key,
)
from tillbook.plans.refresh import refresh_models
from tillbook.registry import QUERIES
from tillbook.sources.raw import RawTables
from tillbook.sources.storage import store_table
from tillbook.streaming.ledger import append_ledger, read_appended_ledger


@pytest.fixture(scope="module")
def books(spark, data_dir) -> Books:
    """Return Books in which the tables that grow with data volume exceed the broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "150k")
    return open_books(session, data_dir / "sf0.1")


@pytest.fixture(scope="module")
def event_shuffles(books):
    baseline_bytes = measure_shuffle_bytes(books.spark, lambda: digest(books.events))
    return lambda action: measure_shuffle_bytes(books.spark, action) / baseline_bytes


@pytest.fixture(scope="module")
def cost_on_stored_models(books, event_shuffles, tmp_path_factory):
    """Return a function that measures a query's relative shuffle volume on stored models.

    The function also asserts that the query returns the same rows on stored and derived models.
    """
    stored_books = refresh_models(books, str(tmp_path_factory.mktemp("models")))

    def measure_shuffle_ratio(name: str) -> float:
        digests = []
        shuffle_ratio = event_shuffles(
            lambda: digests.append(digest(QUERIES[name](books.spark, stored_books)))
        )
        assert digests == [digest(QUERIES[name](books.spark, books))]
        return shuffle_ratio

    return measure_shuffle_ratio


def digest(df) -> tuple:
    return tuple(df.selectExpr("count(*)", "sum(hash(to_json(struct(*))))").first())


def test_bucketing_splits_hot_keys_deduplicates_and_keeps_null_keys(spark):
    distinct_rows = (
        [("hot", n) for n in range(300)]
        + [(None, n) for n in range(100)]
        + [("rare", None)]
    )
    df = make_df(spark, "account string, id int", distinct_rows * 2)
    bucketed_df, buckets_df = bucket_and_deduplicate(
        df, count_by_key(df, ["account"]), "id", bundle_size=40
    )
    joined_df = bucketed_df.join(buckets_df.select(BUCKET_COLUMN), BUCKET_COLUMN)
    assert values(joined_df, "account", "id") == values(df.distinct(), "account", "id")
    assert max(values(bucketed_df.groupBy(BUCKET_COLUMN).count(), "count")) <= 40


def test_ledger_write_does_not_shuffle_ledger_rows(books, event_shuffles, tmp_path):
    results = []
    assert (
        event_shuffles(
            lambda: results.append(
                QUERIES["transaction_ledger"](books.spark, books, str(tmp_path))
            )
        )
        < 1.5
    )
    assert digest(results[0]) == digest(books.ledger.select(results[0].columns))


def test_refresh_shuffles_less_than_twice_the_event_volume(
    books, event_shuffles, tmp_path
):
    assert event_shuffles(lambda: refresh_models(books, str(tmp_path))) < 2


def test_ledger_write_tasks_stay_small_with_partition_coalescing(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillbook.models.books.PAYMENTS_PER_TASK", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    books = open_books(session, data_dir / "sf0.01")
    ledger_df = books.store("ledger", str(tmp_path))
    task_ids_df = ledger_df.selectExpr(
        "regexp_extract(input_file_name(), 'part-([0-9]+)') AS task"
    )
    assert (
        max(values(task_ids_df.groupBy("task").count(), "count"))
        < ledger_df.count() / 4
    )
    assert digest(ledger_df.select(books.ledger.columns)) == digest(books.ledger)


def test_refresh_uses_small_input_splits_and_restores_session_config(
    spark, data_dir, tmp_path, monkeypatch
):
    session, split_sizes = spark.newSession(), set()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2**30)

    def store_table_spy(*args, **kwargs):
        split_sizes.add(int(session.conf.get("spark.sql.files.maxPartitionBytes")))
        return store_table(*args, **kwargs)

    monkeypatch.setattr("tillbook.models.books.store_table", store_table_spy)
    books = open_books(session, data_dir / "sf0.001")
    original_conf = session.conf.getAll
    refresh_models(books, str(tmp_path))
    assert split_sizes == {16 * 2**20}
    assert session.conf.getAll == original_conf


def test_duplicate_charge_evidence_does_not_shuffle_unique_charges(
    cost_on_stored_models,
):
    assert cost_on_stored_models("duplicate_charge_evidence") < 0.15


def test_latest_charges_are_looked_up_only_for_overdue_subscriptions(
    cost_on_stored_models,
):
    assert cost_on_stored_models("unbilled_subscriptions") < 0.08


@pytest.mark.parametrize("name", ["transaction_detail", "price_change_detail"])
def test_detail_reports_shuffle_only_duplicate_rows(cost_on_stored_models, name):
    assert cost_on_stored_models(name) < 0.1


def test_duplicate_charge_check_does_not_shuffle_unique_charges(cost_on_stored_models):
    assert cost_on_stored_models("duplicate_charges") < 0.08


def test_ledger_stream_shuffles_payments_instead_of_events(
    books, event_shuffles, tmp_path
):
    landing, target, checkpoint = (
        str(tmp_path / name) for name in ("landing", "target", "checkpoint")
    )
    books.raw.read("raw_transactions").write.parquet(landing)
    streaming_books = Books(
        RawTables(books.spark, books.raw.folder, {"raw_transactions": landing})
    )
    assert (
        event_shuffles(lambda: append_ledger(streaming_books, target, checkpoint)) < 2.8
    )
    assert digest(read_appended_ledger(books.spark, target)) == digest(books.ledger)
