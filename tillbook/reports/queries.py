"""Report entry points that take a raw table directory or books with custom settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.times import previous_month
from tillbook.models.attempts import attempt_log
from tillbook.models.books import Source, open_books
from tillbook.models.catalog import plan_catalog_regional
from tillbook.models.terms import ATTEMPT_TYPES, REVERSAL_TYPES, SETTLED_TYPES
from tillbook.operators.joins import semi_join
from tillbook.reports import (
    activity,
    authorization,
    failures,
    subscribers,
    transactions,
)

# Maps each analyst-supplied audit list to the ledger column used as its join key.
AUDIT_LISTS = {"audit_references": "provider_reference", "audit_users": "user_id"}


def royalties_report(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate last month's charges, refunds and chargebacks by product and country."""
    books = open_books(spark, source)
    as_of = books.settings.as_of
    return transactions.royalties_report(
        books.invoiced(*previous_month(as_of)).ledger, as_of
    )


def transaction_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ledger totals by date, currency, event type, provider, card and plan."""
    return transactions.transaction_summary(open_books(spark, source).ledger)


def settled_transaction_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ledger totals for the settled events of recent payments."""
    books = open_books(spark, source)
    since = books.settings.settled_summary_since
    return transactions.transaction_summary(
        books.ledger, since, "created", SETTLED_TYPES
    )


def transaction_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return recent ledger lines at day grain, with IDs and amounts."""
    books = open_books(spark, source)
    since = books.settings.detail_since
    return transactions.transaction_detail(
        books.ledger_with_copies, since, is_stored="ledger" in books.stored
    )


def price_change_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate charges since the price change."""
    books = open_books(spark, source)
    effective_date = books.settings.price_change_day
    return transactions.price_change_summary(
        books.invoiced(effective_date).ledger, effective_date
    )


def price_change_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return charges since the price change, with the plan price for comparison."""
    books = open_books(spark, source)
    effective_date = books.settings.price_change_day
    ledger_df = books.invoiced(effective_date).ledger_with_copies
    return transactions.price_change_detail(
        ledger_df, effective_date, is_stored="ledger" in books.stored
    )


def market_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return settled and pending payments for main products in the newest market."""
    books = open_books(spark, source)
    settings = books.settings
    return transactions.market_transactions(
        books.ledger_with_copies,
        settings.new_market,
        settings.new_market_payments_since,
    )


def market_attempts(spark: SparkSession, source: Source) -> DataFrame:
    """Return payment attempts for all products in the newest market since its launch."""
    books = open_books(spark, source)
    market = books.settings.new_market
    launch_cutoff = books.settings.new_market_launch
    return transactions.market_attempts(books.ledger_with_copies, market, launch_cutoff)


def funding_source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count a quarter's payment attempts by funding source, card, plan and amount."""
    books = open_books(spark, source)
    return transactions.funding_source_mix(
        books.ledger, *books.settings.funding_mix_days
    )


def payment_method_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the usage count and last-used date for each payment method type."""
    return transactions.payment_method_activity(open_books(spark, source).ledger)


def subscriber_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count live direct subscriptions by origin, plan, dates, card and last charge."""
    return subscribers.subscriber_summary(open_books(spark, source).status)


def subscriber_summary_all(spark: SparkSession, source: Source) -> DataFrame:
    """Count direct subscriptions of any status, grouped as in :func:`subscriber_summary`."""
    return subscribers.subscriber_summary(open_books(spark, source).status, scope="all")


def subscriber_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return each live direct subscription with its plan, dates, card and last charge."""
    return subscribers.subscriber_detail(open_books(spark, source).status)


def market_launch_cohort(spark: SparkSession, source: Source) -> DataFrame:
    """Count main subscriptions started in the newest market since its launch."""
    books = open_books(spark, source)
    return subscribers.market_launch_cohort(
        books.status, books.settings.new_market, books.settings.new_market_launch
    )


def instalment_plan_switches(spark: SparkSession, source: Source) -> DataFrame:
    """Return subscriptions that switched to an instalment plan, with their previous plan type."""
    return subscribers.instalment_plan_switches(open_books(spark, source).subscriptions)


def authorization_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly authorization rates for all payment providers."""
    books = open_books(spark, source)
    return authorization.authorization_rates(
        books.events, books.settings.authorization_since
    )


def provider_authorization_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the newest provider's daily and overall authorization rates since its rollout."""
    books = open_books(spark, source)
    return authorization.provider_authorization_rates(
        books.events, books.settings.new_provider, books.settings.new_provider_rollout
    )


def authorization_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payment attempts underlying the newest provider's authorization rate."""
    books = open_books(spark, source)
    return authorization.authorization_detail(
        books.ledger_with_copies,
        books.settings.new_provider,
        books.settings.new_provider_rollout,
    )


def failed_attempts_by_invoice(spark: SparkSession, source: Source) -> DataFrame:
    """Return failed attempts with their sequence number in the invoice's attempt log."""
    attempts_df = attempt_log(open_books(spark, source).raw.read("payment_attempts"))
    return failures.failed_attempts_by_invoice(attempts_df)


def failed_attempts_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's soft and hard failures, numbered within each service period."""
    books = open_books(spark, source)
    attempts_df = attempt_log(books.raw.read("payment_attempts"))
    return failures.failed_attempts_by_period(
        attempts_df, books.settings.failure_periods_since
    )


def product_family_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return all subscriptions and payments for the configured product family and sales region."""
    books = open_books(spark, source)
    return activity.product_family_rows(
        activity.activity(books.subscriptions, books.ledger_with_copies),
        plan_catalog_regional(books.plans),
        books.settings.product_family,
        books.settings.product_family_region,
    ).distinct()


def product_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the newest product's subscriptions and payments, with each customer's email address."""
    books = open_books(spark, source)
    return activity.product_customers(
        activity.activity(books.subscriptions, books.ledger_with_copies),
        books.users,
        books.settings.new_product,
        books.settings.new_product_launch,
    ).distinct()


def account_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return all activity for accounts in ``test_emails``, plus test user activity on the newest product."""
    books = open_books(spark, source)
    listed_users_df = semi_join(books.users, books.raw.key_list("test_emails"), "email")
    selections = {
        "LISTED": activity.AccountSelection(listed_users_df),
        "TEST_USER": activity.AccountSelection(
            books.testers, books.settings.new_product, (*ATTEMPT_TYPES, *REVERSAL_TYPES)
        ),
    }
    activity_df = activity.activity(books.subscriptions, books.ledger_with_copies)
    return activity.account_activity(activity_df, selections).distinct()


def transaction_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger lines that match each audit list."""
    books = open_books(spark, source)
    audit_lists = {
        name: (books.raw.key_list(name), column) for name, column in AUDIT_LISTS.items()
    }
    return activity.match_lines_to_lists(
        books.ledger_with_copies, audit_lists
    ).distinct()


def payer_lookup(
    spark: SparkSession,
    source: Source,
    list_name: str = "audit_users",
    event_types: Sequence[str] = ("SUCCESSFUL", "REFUNDED"),
) -> DataFrame:
    """Return the listed users' charges and refunds from the legacy ledger, with their email and test flag."""
    books = open_books(spark, source)
    payer_ids_df = books.raw.key_list(list_name)
    return activity.lookup_transactions(
        books.extract,
        payer_ids_df,
        "user_id",
        event_types=event_types,
        users=books.users,
    )
