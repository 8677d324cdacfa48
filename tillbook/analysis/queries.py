"""Analysis query entry points. Each takes a directory of raw tables or a books object with custom settings."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analysis import collection, lineage, quality, revenue, rollforward
from tillbook.feeds.queries import fx_rates
from tillbook.models.books import Source, open_books
from tillbook.models.events import payments


def settled_revenue_usd(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly settled revenue per region and currency, with its USD equivalent."""
    books = open_books(spark, source)
    return revenue.settled_revenue_usd(books.ledger, fx_rates(spark, books))


def revenue_recognition(spark: SparkSession, source: Source) -> DataFrame:
    """Return settled revenue recognized in each service month, per region, currency and product."""
    return revenue.revenue_recognition(open_books(spark, source).ledger)


def paying_users_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct paying users per region and month, with totals."""
    return revenue.paying_users_approx(open_books(spark, source).events)


def event_rule_differences(spark: SparkSession, source: Source) -> DataFrame:
    """Count events whose values differ between the current and legacy payment rules."""
    return quality.event_rule_differences(
        open_books(spark, source).raw.read("raw_transactions")
    )


def ledger_reference_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Count payments whose subscription, plan, payment method or user is missing."""
    books = open_books(spark, source)
    return quality.ledger_reference_gaps(
        payments(books.raw.read("raw_transactions")),
        books.subscriptions,
        books.payment_methods,
        books.users,
    )


def subscription_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each subscription back through its plan switches."""
    return lineage.subscription_lineage(open_books(spark, source).subscription_records)


def subscription_rollforward(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly movements in the subscription base and its annualized list value."""
    books = open_books(spark, source)
    return rollforward.subscription_rollforward(
        books.subscriptions, books.settings.as_of
    )


def settlement_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quantiles and maximum of the pending-to-settled delay, per provider and funding source."""
    books = open_books(spark, source)
    return collection.settlement_delay_quantiles(
        books.events_with_copies, books.payment_methods
    )


def retry_recovery_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the recovery probability of each recently declined payment."""
    books = open_books(spark, source)
    scored_since = books.settings.recovery_scored_since
    return collection.retry_recovery_scores(books.events_with_copies, scored_since)
