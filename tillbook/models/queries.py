"""Query entry points that build the models from a directory of raw tables.

The five model tables are written to ``target`` and read back. If no target is given, they are
written to a unique path in the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import catalog, events
from tillbook.models.books import Source, open_books
from tillbook.models.schemas import LEDGER_CORE, SUBSCRIPTION_CORE
from tillbook.models.subscriptions import FLAT_SUBSCRIPTION_COLUMNS
from tillbook.sources.storage import make_unique_path


def plan_catalog(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store the price plans with their product, campaigns, launch wave and major-unit price."""
    return _store_model(spark, source, "plans", target)


def users_model(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store the users from all regions."""
    return _store_model(spark, source, "users", target)


def payment_methods_model(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store the latest version of each payment method, with card, location and status."""
    return _store_model(spark, source, "payment_methods", target)


def subscriptions_model(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store the subscriptions with plan, user and sales channel; return their core columns."""
    return _store_model(spark, source, "subscriptions", target).selectExpr(
        *SUBSCRIPTION_CORE.names
    )


def transaction_ledger(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store the signed payment ledger; return its core columns."""
    return _store_model(spark, source, "ledger", target).selectExpr(*LEDGER_CORE.names)


def plan_catalog_regional(spark: SparkSession, source: Source) -> DataFrame:
    """Return the narrower legacy catalog, with the sales region of each plan's market."""
    return catalog.plan_catalog_regional(open_books(spark, source).plans)


def catalog_tiers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the tier types in the product catalog."""
    return catalog.catalog_tiers(open_books(spark, source).raw.read("raw_products"))


def subscriptions_flat(spark: SparkSession, source: Source) -> DataFrame:
    """Return flattened raw subscriptions, with separate columns for the three sales channels."""
    return open_books(spark, source).subscription_records.selectExpr(
        *FLAT_SUBSCRIPTION_COLUMNS
    )


def payment_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return one typed event per payment state, with signed amounts in minor units."""
    return open_books(spark, source).events


def payment_events_legacy(spark: SparkSession, source: Source) -> DataFrame:
    """Return payment events using the sign, currency and tax rules of the legacy reports."""
    return events.payment_events_legacy(
        open_books(spark, source).raw.read("raw_transactions")
    )


def payment_events_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Return payment events for auditing, with all source amounts unchanged."""
    return events.payment_events_wide(
        open_books(spark, source).raw.read("raw_transactions")
    )


def transaction_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Return the legacy ledger extract at each region's time grain."""
    return open_books(spark, source).extract


def latest_charge(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest charge for each subscription."""
    return open_books(spark, source).latest_charges


def subscription_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return every subscription with its plan, latest charge and scope flags."""
    return open_books(spark, source).status


def test_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return test accounts, identified by the test flag or a marker in their email address."""
    return open_books(spark, source).testers


def refund_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total of refunds and chargebacks per payment."""
    return open_books(spark, source).refunds


def _store_model(
    spark: SparkSession, source: Source, model: str, target: str | None
) -> DataFrame:
    return open_books(spark, source).store(
        model, target or make_unique_path(spark, "models")
    )
