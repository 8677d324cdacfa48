"""Tests for the incremental jobs across restarts, redelivered messages and interruptions."""

import json
from pathlib import Path

import pytest
from tests.records import (
    make_amount,
    parse_utc,
    make_books,
    paid,
    make_payment,
    make_refund,
    step,
    make_subscription,
    values,
    write_tables,
)
from tillbook.controls.queries import duplicate_charges
from tillbook.plans.refresh import refresh_models
from tillbook.sources.schemas import struct
from tillbook.streaming.duplicate_charges import (
    read_open_duplicate_charges,
    track_duplicate_charges,
)
from tillbook.streaming.failures import monitor_failures
from tillbook.streaming.fx_rates import load_fx_rates
from tillbook.streaming.ledger import append_ledger, read_appended_ledger
from tillbook.streaming.payment_methods import upsert_payment_methods


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


def test_duplicate_charge_finding_is_opened_updated_and_retracted(
    spark, landing, target, checkpoint
):
    books = make_books(spark, landing)
    query = track_duplicate_charges(books, target, checkpoint, every="100 milliseconds")

    def ingest_and_get_charge_counts(*payments: dict) -> list[int]:
        write_tables(landing, raw_transactions=payments)
        query.processAllAvailable()
        return values(read_open_duplicate_charges(spark, target), "charge_count")

    # This charge resolves to the ID of another user's payment, whose refund arrives last.
    chargeback = {"providerChargebackReference": "elsewhere"}
    linked_charge = make_payment(
        "c", step(successful={"providerPaymentReference": "p"}, chargeback=chargeback)
    )
    other_user_refund = make_payment(
        "elsewhere", make_refund(make_amount(1)), userId="u2", created="2025-01-01"
    )
    try:
        assert ingest_and_get_charge_counts(make_payment("a", paid())) == []
        assert ingest_and_get_charge_counts(
            make_payment("a", paid()), make_payment("b", paid())
        ) == [2]
        assert ingest_and_get_charge_counts(linked_charge) == [3]
        assert ingest_and_get_charge_counts(other_user_refund) == []
    finally:
        query.stop()


def test_late_payment_reads_only_its_date_partition(spark, landing, target, checkpoint):
    payments = [
        make_payment(day, paid(), created=day)
        for day in ("2024-02-01", "2024-02-02", "2024-08-01")
    ]
    books = make_books(spark, landing, raw_transactions=payments)
    track_duplicate_charges(books, target, checkpoint)
    # Corrupt the files for the two later days, so that reading either would fail the batch.
    _, *later_day_files = sorted(Path(target).glob("journal/days/*/*.parquet"))
    for file in later_day_files:
        file.write_text("spoilt")
    write_tables(
        landing, raw_transactions=[make_payment("late", paid(), created="2024-02-01")]
    )
    track_duplicate_charges(books, target, checkpoint)
    assert len(later_day_files) == 2 and values(
        read_open_duplicate_charges(spark, target), "charge_count"
    ) == [2]


@pytest.mark.parametrize("models", ["derived", "stored"])
def test_billed_amount_uses_subscription_added_mid_stream(
    spark, landing, target, checkpoint, models
):
    def refresh_books():
        books = make_books(spark, landing)
        return (
            refresh_models(books, f"{target}-models", with_ledger=False)
            if models == "stored"
            else books
        )

    query = append_ledger(refresh_books(), target, checkpoint, every="100 milliseconds")
    try:
        write_tables(landing, raw_transactions=[make_payment("first", paid())])
        query.processAllAvailable()
        write_tables(landing, raw_subscriptions=[make_subscription("new")])
        refresh_books()
        write_tables(
            landing, raw_transactions=[make_payment("second", paid(), of="new")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(read_appended_ledger(spark, target), "billed_amount") == [9.99, 9.99]
