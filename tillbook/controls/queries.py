"""Query entry points for the controls. Each accepts a raw table directory or ``Books`` with custom settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.controls import (
    addons,
    charges,
    duplicates,
    leakage,
    refunds_due,
    renewals,
    testers,
    volumes,
)
from tillbook.functions.sql_text import literal
from tillbook.functions.text import isin_optional
from tillbook.functions.times import earliest_cutoff
from tillbook.models.books import Books, Source, open_books
from tillbook.models.events import (
    events_with_duplicates,
    deduplicate_events,
    deduplicate_with_shared_shuffle,
)
from tillbook.models.ledger import refund_totals
from tillbook.models.schemas import LEDGER_CORE, SUBSCRIPTION_CORE
from tillbook.models.terms import REVERSAL_TYPES
from tillbook.operators.reshape import union_all
from tillbook.sources.schemas import LEAN_TRANSACTIONS

# Maps each billing run type to the raw table containing its payments.
BILLING_RUNS = {"REGULAR": "raw_transactions", "CATCHUP": "raw_catchup_transactions"}


def duplicate_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers charged more than once for the same product and service day, with no refund."""
    books = _get_shared_scan_books(open_books(spark, source))
    return duplicates.duplicate_charges(
        _get_candidate_charges(books),
        books.refunds,
        books.settings.charges_checked_since,
    )


def duplicate_charge_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per unrefunded duplicate charge with its provider reference, excluding test users."""
    books = _get_shared_scan_books(open_books(spark, source))
    return duplicates.duplicate_charge_lines(
        _get_candidate_charges(books),
        books.refunds,
        books.settings.charges_checked_since,
        books.testers,
    )


def duplicate_charge_evidence(spark: SparkSession, source: Source) -> DataFrame:
    """Return each unrefunded duplicate group with an array of its charges, excluding test users."""
    return duplicates.duplicate_charge_evidence(duplicate_charge_lines(spark, source))


def duplicate_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return users with more than one live, directly billed main subscription."""
    return duplicates.duplicate_subscriptions(open_books(spark, source).subscriptions)


def duplicate_subscription_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return every live subscription and its latest charge for users with duplicate subscriptions."""
    return duplicates.duplicate_subscription_detail(open_books(spark, source).status)


def unbilled_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return paid subscriptions that are still live past their region's grace period."""
    books = open_books(spark, source)
    subscriptions = books.subscriptions_with_copies
    as_of = books.settings.as_of
    rules = books.settings.grace_rules
    overdue_books = books.charged_for(
        renewals.overdue_subscriptions(subscriptions, as_of, rules)
    )
    return renewals.unbilled_subscriptions(
        subscriptions, overdue_books.latest_charges, as_of, rules
    ).distinct()


def renewal_date_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Return subscriptions whose next renewal date is missing or too far in the future."""
    books = open_books(spark, source)
    return renewals.renewal_date_anomalies(
        books.subscriptions_with_copies, books.settings.as_of
    ).distinct()


def subscriptions_in_grace(spark: SparkSession, source: Source) -> DataFrame:
    """Count directly billed subscriptions awaiting renewal, by due date."""
    books = open_books(spark, source)
    return renewals.subscriptions_in_grace(
        books.subscriptions_with_copies, books.settings.as_of
    )


def renewals_at_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Return upcoming renewals whose payment method is missing, invalid or about to expire."""
    books = open_books(spark, source)
    as_of = books.settings.as_of
    days_ahead = books.settings.renewal_outlook_days
    return renewals.renewals_at_risk(
        books.subscriptions_with_copies, books.payment_methods, as_of, days_ahead
    ).distinct()


def overbilled_charges(
    spark: SparkSession, source: Source, shown: StructType = LEDGER_CORE
) -> DataFrame:
    """Return unrefunded payment attempts above the plan price."""
    books = open_books(spark, source)
    settings = books.settings
    overbilled = charges.overbilled_charges(
        books.ledger_with_copies,
        books.refunds,
        settings.charges_checked_since,
        settings.tax_on_top_regions,
    )
    return overbilled.selectExpr(*shown.names, *charges.REFUND_COLUMNS).distinct()


def over_refunded_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return payments whose refunds and chargebacks exceed the collected amount."""
    return charges.over_refunded_payments(open_books(spark, source).events)


def instant_debit_settlements(spark: SparkSession, source: Source) -> DataFrame:
    """Return direct debits reported as paid less than an hour after becoming pending."""
    books = open_books(spark, source)
    funding_source = books.settings.direct_debit_source
    return charges.instant_debit_settlements(books.ledger_with_copies, funding_source)


def live_addons(spark: SparkSession, source: Source) -> DataFrame:
    """Return live, directly billed add-ons."""
    return addons.live_addons(open_books(spark, source).status)


def addons_without_base(
    spark: SparkSession, source: Source, shown: StructType = SUBSCRIPTION_CORE
) -> DataFrame:
    """Return live add-ons that have no base subscription ID."""
    orphaned_addons = addons.addons_without_base(
        open_books(spark, source).subscriptions_with_copies
    )
    return orphaned_addons.selectExpr(*shown.names).distinct()


def addons_on_terminated_base(spark: SparkSession, source: Source) -> DataFrame:
    """Return live add-ons whose base subscription is terminated."""
    return addons.addons_on_terminated_base(open_books(spark, source).subscriptions)


def partner_addon_partial_refunds(
    spark: SparkSession, source: Source, shown: StructType = LEDGER_CORE
) -> DataFrame:
    """Return partial refunds of add-ons whose base subscription was sold by a partner."""
    books = open_books(spark, source)
    return addons.partner_addon_partial_refunds(
        books.ledger, books.subscriptions
    ).selectExpr(*shown.names)


def daily_payment_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate charges and refunds by day and launch wave."""
    books = open_books(spark, source)
    settings = books.settings
    return volumes.daily_payment_volume(
        books.ledger_with_copies,
        settings.volume_charges_since,
        settings.volume_refunds_since,
    )


def wave_payment_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the latest launch wave's charges and refunds by day, market and product type."""
    books = open_books(spark, source)
    launch_cutoff = books.settings.new_market_launch
    lines = books.ledger_with_copies.filter(
        isin_optional("launch_wave", [books.settings.new_wave])
    )
    return volumes.daily_payment_volume(
        lines,
        launch_cutoff,
        launch_cutoff,
        ("launch_wave", "plan_market", "product_type"),
    )


def recurring_billing_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate automated payments by hour and outcome."""
    books = open_books(spark, source)
    since = books.settings.recurring_billing_since
    return volumes.recurring_billing_by_hour(books.events_with_copies, since)


def suspected_test_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return active subscriptions that were likely created during launch testing."""
    books = open_books(spark, source)
    settings = books.settings
    return testers.suspected_test_subscriptions(
        books.subscriptions_with_copies,
        settings.launch_test_region,
        settings.launch_test_last_day,
        settings.test_marker,
        settings.legacy_product_marker,
    ).distinct()


def unflagged_test_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return users in the ``test_emails`` list whose accounts lack the test flag."""
    books = open_books(spark, source)
    return testers.unflagged_test_users(
        books.testers, books.raw.key_list("test_emails")
    )


def refunds_due_test_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return outstanding refunds for test accounts."""
    books = open_books(spark, source)
    markers = (books.settings.test_marker, books.settings.legacy_product_marker)
    return refunds_due.refunds_due_test_accounts(
        books.ledger_with_copies, books.refunds, books.users, *markers
    )


def refunds_due_by_reference(spark: SparkSession, source: Source) -> DataFrame:
    """Return outstanding refunds for the charges in the ``refund_references`` list."""
    books = open_books(spark, source)
    references = books.raw.key_list("refund_references")
    outstanding_refunds = refunds_due.refunds_due_by_reference(
        books.ledger_with_copies, books.refunds, references
    )
    return outstanding_refunds.distinct()


def charges_after_termination(spark: SparkSession, source: Source) -> DataFrame:
    """Return outstanding refunds for billing periods that began after the subscription was terminated."""
    books = open_books(spark, source)

    def get_refunds_due(billing_run: str, table: str) -> DataFrame:
        events = events_with_duplicates(books.raw.read(table, LEAN_TRANSACTIONS))
        refunds = refund_totals(books.ledger_of(deduplicate_events(events)))
        late_charges = refunds_due.charges_after_termination(
            books.ledger_of(events), refunds
        )
        return late_charges.selectExpr(f"{literal(billing_run)} AS billing_run", "*")

    return union_all(
        get_refunds_due(*billing_run) for billing_run in BILLING_RUNS.items()
    )


def extract_refund_controls(
    spark: SparkSession, source: Source, list_name: str = "refund_references"
) -> DataFrame:
    """Check the legacy ledger for unrefunded overbilling and refunds due on test accounts or listed references."""
    books = open_books(spark, source)
    settings = books.settings
    is_overbilled = charges.is_above_price(
        settings.tax_on_top_regions
    ) & charges.is_checked_in_region(settings.extract_checked_since)
    markers = (settings.test_marker, settings.legacy_product_marker)
    references = books.raw.key_list(list_name)
    return refunds_due.refund_controls(
        books.extract, is_overbilled, books.users, references, *markers
    )


def unpaid_service_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return service date ranges with no successful charge, for direct subscriptions with a positive price."""
    books = open_books(spark, source)
    return leakage.unpaid_service_gaps(
        books.subscriptions, books.ledger_with_copies, books.settings.as_of
    )


def _get_candidate_charges(books: Books) -> DataFrame:
    """Return ledger lines to check for duplicate charges. Prefiltering only helps with a materialized ledger."""
    if "ledger" not in books.stored:
        return books.ledger
    return duplicates.find_duplicate_candidates(
        books.ledger, books.settings.charges_checked_since
    )


def _get_shared_scan_books(books: Books) -> Books:
    """Return ``Books`` that reads in-scope charges and all refunds in a single scan of the raw transactions."""
    if "ledger" in books.stored:
        return books
    since = books.settings.charges_checked_since
    event_filter = duplicates.is_checked_charge(
        since and earliest_cutoff(since)
    ) | isin_optional("event_type", REVERSAL_TYPES)
    events = deduplicate_with_shared_shuffle(
        books.events_with_copies.filter(event_filter), duplicates.CHECKED_EVENT_COLUMNS
    )
    return books.using(events=events, events_with_copies=events)
