"""Incremental detection of unrefunded duplicate charges as payments arrive.

Each micro-batch appends its charges and reversals to a narrow journal table. The affected groups are
then re-evaluated with the batch control's rules, so the findings always match a full batch run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.controls.duplicates import (
    IS_UNREFUNDED_DUPLICATE,
    DUPLICATE_CHARGE_KEYS,
    aggregate_charge_groups,
    is_checked_charge,
)
from tillbook.functions.text import isin_optional
from tillbook.functions.times import WaveCutoff
from tillbook.models.books import Books
from tillbook.models.events import EVENT_KEY
from tillbook.models.ledger import refund_totals
from tillbook.models.terms import REVERSAL_TYPES
from tillbook.operators.joins import semi_join
from tillbook.operators.listing import join_group_members
from tillbook.operators.ranking import deduplicate
from tillbook.operators.reshape import at_day_grain
from tillbook.sources.history import empty_table
from tillbook.sources.schemas import DAY, DOUBLE, INT, LONG, STRING, struct
from tillbook.sources.storage import join_path, has_files, materialize
from tillbook.streaming.ledger import start_ledger_stream
from tillbook.streaming.sinks import UpsertTable

CHARGE_GROUP_SCHEMA = struct(
    region=STRING,
    user_id=STRING,
    source_type=STRING,
    created_day=DAY,
    service_start_day=DAY,
    product_type=STRING,
    product_name=STRING,
    plan_price=DOUBLE,
)
GROUP_TOTALS_SCHEMA = struct(
    CHARGE_GROUP_SCHEMA,
    charge_count=LONG,
    charged_minor=LONG,
    refunds_count=LONG,
    refunded_minor=LONG,
)
JOURNAL_SCHEMA = struct(
    CHARGE_GROUP_SCHEMA,
    transaction_id=STRING,
    transition_index=INT,
    event_type=STRING,
    event_id=STRING,
    original_transaction_id=STRING,
    billed_minor=LONG,
    billed_amount=DOUBLE,
    kind=STRING,
)

# Journal entry kinds. A charge normally has its payment's ID, so its refunds arrive with it and share
# its date. The rare charge with a different ID is "linked": a payment from any date may refund it.
CHARGE = "charge"
LINKED = "linked"
REVERSAL = "reversal"


@dataclass(frozen=True)
class ChargeJournal:
    """Charges and reversals partitioned by payment creation date, plus a separate copy of linked charges.

    The journal is append-only. A batch replayed after a restart appends its entries again, and they
    are deduplicated before aggregation.
    """

    spark: SparkSession
    folder: str
    days_per_folder: int

    def add(self, entries: DataFrame) -> None:
        partitioned = entries.withColumn("period", self._period()).hint(
            "rebalance", "period"
        )
        partitioned.write.mode("append").partitionBy("period").parquet(
            join_path(self.folder, "days")
        )
        linked_charges = _filter_by_kind(entries, LINKED)
        if not linked_charges.isEmpty():
            linked_charges.hint("rebalance").write.mode("append").parquet(
                join_path(self.folder, "linked")
            )

    def on_days_of(self, groups: DataFrame) -> DataFrame:
        """Read the partitions covering the groups' dates. No other partition is listed or scanned."""
        periods = groups.select(self._period()).distinct().collect()
        return self._read(
            *(
                join_path(self.folder, "days", f"period={period}")
                for (period,) in periods
            )
        )

    def linked_charges(self) -> DataFrame | None:
        path = join_path(self.folder, "linked")
        return self._read(path) if has_files(self.spark, path) else None

    def reversals_of(self, payment_ids: DataFrame) -> DataFrame:
        reversals = _filter_by_kind(
            self._read(join_path(self.folder, "days")), REVERSAL
        )
        return semi_join(reversals, payment_ids, "original_transaction_id")

    def _period(self) -> Column:
        return F.expr(f"coalesce(unix_date(created_day) DIV {self.days_per_folder}, 0)")

    def _read(self, *paths: str) -> DataFrame:
        if not paths:
            return empty_table(self.spark, JOURNAL_SCHEMA)
        return self.spark.read.schema(JOURNAL_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )


def track_duplicate_charges(
    books: Books,
    target: str,
    checkpoint: str,
    every: str | None = None,
    days_per_folder: int = 1,
) -> StreamingQuery:
    """Insert, update and resolve the findings in ``target`` as new transactions arrive.

    For low daily payment volumes, increase ``days_per_folder`` to avoid many small journal files. The
    value must not change for an existing target.
    """

    def update_findings(ledger_lines: DataFrame, batch_id: int) -> None:
        journal = ChargeJournal(
            ledger_lines.sparkSession, join_path(target, "journal"), days_per_folder
        )
        entries = materialize(
            _build_journal_entries(ledger_lines, books.settings.charges_checked_since)
        )
        journal.add(entries)
        # Charges are append-only, so a single-charge group has no earlier finding to update.
        _get_findings_table(target).upsert(
            _aggregate_affected_groups(entries, journal).filter("charge_count > 1"),
            batch_id,
        )

    return start_ledger_stream(books, update_findings, checkpoint, every)


def read_open_duplicate_charges(spark: SparkSession, target: str) -> DataFrame:
    """Read the findings from :func:`track_duplicate_charges` that have not been resolved by a refund."""
    return _get_findings_table(target).read(spark).filter(IS_UNREFUNDED_DUPLICATE)


def _get_findings_table(target: str) -> UpsertTable:
    return UpsertTable(
        join_path(target, "findings"), GROUP_TOTALS_SCHEMA, DUPLICATE_CHARGE_KEYS
    )


def _build_journal_entries(ledger_lines: DataFrame, cutoff: WaveCutoff) -> DataFrame:
    is_charge = is_checked_charge(cutoff)
    kind = (
        F.when(isin_optional("event_type", REVERSAL_TYPES), REVERSAL)
        .when(is_charge & F.expr("event_id <> transaction_id"), LINKED)
        .when(is_charge, CHARGE)
    )
    return at_day_grain(
        ledger_lines.withColumn("kind", kind).filter("kind IS NOT NULL"),
        JOURNAL_SCHEMA.names,
    )


def _filter_by_kind(entries: DataFrame, *kinds: str) -> DataFrame:
    return entries.filter(isin_optional("kind", kinds))


def _aggregate_affected_groups(
    new_entries: DataFrame, journal: ChargeJournal
) -> DataFrame:
    """Recompute totals over the full history of each group that the new entries may have changed."""
    affected_charges = _filter_by_kind(new_entries, CHARGE, LINKED)
    linked_charges = journal.linked_charges()
    if linked_charges is not None:
        newly_refunded_ids = _filter_by_kind(new_entries, REVERSAL).select(
            "original_transaction_id"
        )
        affected_charges = affected_charges.unionByName(
            semi_join(linked_charges, newly_refunded_ids, "event_id")
        )
    entries = journal.on_days_of(affected_charges)
    groups = affected_charges.select(*DUPLICATE_CHARGE_KEYS).distinct()

    reversals = _filter_by_kind(entries, REVERSAL)
    if linked_charges is not None:
        linked_charge_ids = join_group_members(
            groups, linked_charges, DUPLICATE_CHARGE_KEYS
        ).select("event_id")
        if not linked_charge_ids.isEmpty():
            reversals = reversals.unionByName(journal.reversals_of(linked_charge_ids))
    charges = join_group_members(
        groups, _filter_by_kind(entries, CHARGE, LINKED), DUPLICATE_CHARGE_KEYS
    )
    refunds = refund_totals(deduplicate(reversals, EVENT_KEY))
    return aggregate_charge_groups(
        deduplicate(charges, EVENT_KEY), refunds, DUPLICATE_CHARGE_KEYS
    )
