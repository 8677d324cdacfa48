"""Build, store and load the finance models for a set of raw tables."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import cached_property
from os import PathLike
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.times import utc_month
from tillbook.models import schemas
from tillbook.models.catalog import plan_catalog
from tillbook.models.events import (
    EVENT_COLUMNS,
    events_with_duplicates,
    legacy_events_with_duplicates,
    flatten_payment_messages,
    deduplicate_events,
)
from tillbook.models.ledger import (
    ACCOUNT_KEY,
    bucket_events,
    refund_totals,
    transaction_extract,
    transaction_ledger,
)
from tillbook.models.payment_methods import payment_methods
from tillbook.models.status import latest_charge, subscription_status
from tillbook.models.subscriptions import (
    flatten_subscription_messages,
    subscription_records,
    subscriptions,
)
from tillbook.models.users import flatten_user_messages, flag_test_users, users
from tillbook.operators.bundles import count_by_key
from tillbook.operators.joins import split_by_hash_filter
from tillbook.session import enough_partitions, sortable_splits, apply_default_settings
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.catalog import resolve_table_location, resolve_table
from tillbook.sources.raw import RawTables
from tillbook.sources.schemas import DAY, LEAN_TRANSACTIONS, struct
from tillbook.sources.storage import (
    read_text_file,
    read_table,
    scratch_folder,
    store_table,
)

CATALOG_TABLES = ("raw_price_plans", "raw_products", "raw_campaigns")

# Marker file that lists the refreshed models once all are written. Empty while a refresh is in progress.
REFRESH_MARKER = "_refreshed"

INVOICE_MONTH = "invoice_month"

# Sized so that each task can sort its ledger lines in memory.
PAYMENTS_PER_TASK = 75_000


class ModelTable(NamedTuple):
    """A model's table definition: its name, its schema and any partition-only columns (``partitions``)."""

    name: str
    schema: StructType
    partitions: StructType = StructType()

    def read(self, spark: SparkSession, target: str) -> DataFrame:
        return read_table(
            spark, target, self.name, StructType([*self.schema, *self.partitions])
        )


MODEL_TABLES = {
    "plans": ModelTable("plan_catalog", schemas.PLANS),
    "users": ModelTable("users_model", schemas.USERS),
    "payment_methods": ModelTable("payment_methods_model", schemas.PAYMENT_METHODS),
    "subscriptions": ModelTable("subscriptions_model", schemas.SUBSCRIPTIONS),
    "ledger": ModelTable(
        "transaction_ledger", schemas.LEDGER, struct(**{INVOICE_MONTH: DAY})
    ),
}


class Books:
    """Plans, users, payment methods, subscriptions, events, status and ledger, as lazy DataFrames.

    Each model is derived from the raw tables on first access, unless it has been stored, in which
    case it and its downstream models read the stored table. Prefer derived models for a single
    query, as they read only the data it needs. Prefer stored models when running many queries.

    Deduplicating redelivered messages requires a full-table shuffle. Queries that are unaffected by
    duplicates, or that can deduplicate a small result at the end, use the ``_with_copies`` models.
    """

    def __init__(
        self,
        raw: RawTables,
        settings: Settings = DEFAULTS,
        stored: Mapping[str, DataFrame] | None = None,
        stored_at: str | None = None,
    ):
        self.spark = raw.spark
        self.raw = raw
        self.settings = settings
        self.stored = dict(stored or {})
        self.stored_at = stored_at
        # Prepopulate the cached properties so stored models are not derived again.
        vars(self).update(self.stored)
        if "ledger" in self.stored:
            self.ledger = self.ledger.drop(INVOICE_MONTH)

    def store(self, model: str, target: str) -> DataFrame:
        """Overwrite a model's table in a directory or database, and return a DataFrame that reads it.

        The ledger is partitioned by invoice start month. Its other timestamps correlate with the invoice
        start and files are sorted, so filters on those timestamps, region and event type skip row groups.
        Each task writes its own file per month: shuffling the wide rows would cost more than computing them.
        """
        table_name = MODEL_TABLES[model].name
        # Deduplication runs in the scan stage, where it sorts each task's entire input split.
        with sortable_splits(self.spark):
            if model != "ledger":
                return store_table(
                    getattr(self, model), target, table_name, compact=True
                )
            with self._whole_ledger() as ledger:
                output_df = ledger.withColumn(INVOICE_MONTH, utc_month("invoice_start"))
                output_df = output_df.sortWithinPartitions(
                    INVOICE_MONTH, "region", "event_type", "occurred"
                )
                return store_table(
                    output_df, target, table_name, [INVOICE_MONTH], compact=True
                )

    @contextmanager
    def _whole_ledger(self) -> Iterator[DataFrame]:
        """Yield the ledger for a single scan of all rows and columns inside the ``with`` block."""
        if self.stored.keys() & {"ledger", "events", "events_with_copies"}:
            yield self.ledger
            return
        payments = flatten_payment_messages(
            self.raw.read("raw_transactions", LEAN_TRANSACTIONS)
        )
        with scratch_folder(self.spark, "ledger") as temp_dir:
            account_counts = store_table(
                count_by_key(payments, ACCOUNT_KEY), temp_dir, "accounts", compact=True
            )
            (payment_count,) = account_counts.selectExpr(
                "coalesce(sum(count), 0)"
            ).first()
            with enough_partitions(self.spark, payment_count // PAYMENTS_PER_TASK):
                yield self.ledger_of(*bucket_events(payments, account_counts))

    def using(self, **overrides: DataFrame) -> "Books":
        """Return a new instance that uses the given tables in place of derived models."""
        return Books(self.raw, self.settings, self.stored | overrides)

    def stored_in(self, target: str) -> "Books":
        """Return a new instance backed by the last refresh. Raise if it is missing or incomplete."""
        models = read_text_file(
            self.spark, refresh_marker_path(self.spark, target)
        ).split()
        if not models:
            raise FileNotFoundError(
                f"the models in {target} are missing or incomplete; refresh them"
            )
        stored = {
            model: MODEL_TABLES[model].read(self.spark, target) for model in models
        }
        return Books(self.raw, self.settings, stored, target)

    def reopened(self) -> "Books":
        """Reload the tables into a new instance. A model's file listing is fixed when it is opened."""
        return self.stored_in(self.stored_at) if self.stored_at else self.using()

    def invoiced(self, start_date: date, end_date: date = date.max) -> "Books":
        """Prune the stored ledger, if any, to the invoice month partitions that overlap the date range."""
        if (
            "ledger" not in self.stored
            or INVOICE_MONTH not in self.stored["ledger"].columns
        ):
            return self
        partition_filter = f"{INVOICE_MONTH} BETWEEN DATE '{start_date:%Y-%m}-01' AND DATE '{end_date:%Y-%m}-01'"
        return self.using(ledger=self.stored["ledger"].filter(partition_filter))

    def charged_for(self, subscriptions: DataFrame) -> "Books":
        """Prefilter the stored ledger, if any, by subscription to reduce shuffle size. Other rows may remain."""
        if "ledger" not in self.stored:
            return self
        hashes = subscriptions.select(F.xxhash64("global_subscription_id"))
        return self.using(
            ledger=split_by_hash_filter(
                self.stored["ledger"], hashes, F.xxhash64("source_reference")
            )[0]
        )

    @cached_property
    def plans(self) -> DataFrame:
        catalog = plan_catalog(*map(self.raw.read, CATALOG_TABLES))
        return self.raw.broadcast_if_small(catalog, *CATALOG_TABLES)

    @cached_property
    def users(self) -> DataFrame:
        return users(self.raw.read("raw_users"))

    @cached_property
    def users_with_copies(self) -> DataFrame:
        """Users, possibly including duplicates from redelivered messages."""
        return (
            self.users
            if "users" in self.stored
            else flatten_user_messages(self.raw.read("raw_users"))
        )

    @cached_property
    def testers(self) -> DataFrame:
        return flag_test_users(
            self.users_with_copies, self.settings.test_marker
        ).distinct()

    @cached_property
    def payment_methods(self) -> DataFrame:
        return payment_methods(self.raw.read("raw_payment_methods"))

    @cached_property
    def subscription_records(self) -> DataFrame:
        return subscription_records(self.raw.read("raw_subscriptions"))

    @cached_property
    def subscriptions(self) -> DataFrame:
        return subscriptions(self.subscription_records, self.plans, self.users)

    @cached_property
    def subscriptions_with_copies(self) -> DataFrame:
        """Subscriptions, possibly including duplicates from redelivered messages."""
        if "subscriptions" in self.stored:
            return self.subscriptions
        return subscriptions(
            flatten_subscription_messages(self.raw.read("raw_subscriptions")),
            self.plans,
            self.users,
        )

    @cached_property
    def events_with_copies(self) -> DataFrame:
        """Events, possibly including duplicates from redelivered messages."""
        if "ledger" in self.stored:
            return self.events
        return events_with_duplicates(
            self.raw.read("raw_transactions", LEAN_TRANSACTIONS)
        )

    @cached_property
    def events(self) -> DataFrame:
        if "ledger" in self.stored:
            return self.ledger.selectExpr(*EVENT_COLUMNS)
        return deduplicate_events(self.events_with_copies)

    @cached_property
    def ledger_with_copies(self) -> DataFrame:
        """The ledger, possibly including duplicates from redelivered messages."""
        return (
            self.ledger
            if "ledger" in self.stored
            else self.ledger_of(self.events_with_copies)
        )

    @cached_property
    def ledger(self) -> DataFrame:
        return self.ledger_of(self.events)

    @cached_property
    def extract(self) -> DataFrame:
        """The ledger in its legacy format."""
        legacy_events = legacy_events_with_duplicates(self.raw.read("raw_transactions"))
        return transaction_extract(
            legacy_events, self.subscriptions, self.payment_methods
        )

    @cached_property
    def refunds(self) -> DataFrame:
        return refund_totals(self.ledger)

    @cached_property
    def latest_charges(self) -> DataFrame:
        return latest_charge(self.events_with_copies, self.payment_methods)

    @cached_property
    def status(self) -> DataFrame:
        return subscription_status(self.subscriptions, self.latest_charges)

    def ledger_of(
        self, events: DataFrame, buckets: DataFrame | None = None
    ) -> DataFrame:
        """Build ledger lines for the given events, using their buckets if provided."""
        launches = self.settings.launches
        return transaction_ledger(
            events, self.subscriptions, self.payment_methods, launches, buckets
        )


def refresh_marker_path(spark: SparkSession, target: str) -> str:
    """Return the path of the marker file that records a completed refresh in a directory or database."""
    return resolve_table_location(spark, resolve_table(target, REFRESH_MARKER))


Source = str | PathLike | Books
"""A query's input: a directory of raw tables (read with default settings) or a :class:`Books` instance."""


def open_books(spark: SparkSession, source: Source) -> Books:
    """Resolve a source to :class:`Books`. Passing a path also applies the default session settings."""
    return (
        source
        if isinstance(source, Books)
        else Books(RawTables(apply_default_settings(spark), str(source)))
    )
