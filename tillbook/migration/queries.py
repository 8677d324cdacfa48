"""Migration check queries that run against a directory of raw tables or an existing ``Books`` instance."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.migration import absorption, reconciliation
from tillbook.models.books import Books, Source, open_books
from tillbook.models.catalog import price_plans
from tillbook.models.events import payments


def migration_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the exported subscriptions that were migrated and those that failed for user or other reasons."""
    return reconciliation.migration_funnel(_load_migration(open_books(spark, source)))


def migration_exceptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each subscription that was not migrated correctly, with the cause."""
    return reconciliation.migration_exceptions(
        _load_migration(open_books(spark, source))
    )


def migration_plans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the absorbed service's web plans and the web plans that replace them."""
    books = open_books(spark, source)
    plans_df = price_plans(books.raw.read("raw_price_plans"))
    source_plans_df = absorption.select_plans(
        plans_df, books.settings.absorbed_realm, (), absorption.WEB
    )
    return absorption.migration_plans(
        source_plans_df, _replacement_plans(books, absorption.WEB)
    )


def migrated_users_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count migrated users by the day their account was created in the new system."""
    books = open_books(spark, source)
    return absorption.migrated_users_by_day(
        books.raw.read("migration_records"), books.users
    )


def migrated_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the live subscriptions on replacement plans across all providers."""
    books = open_books(spark, source)
    return absorption.migrated_subscriptions(
        books.subscription_records,
        _replacement_plans(books),
        books.settings.absorbing_realm,
    )


def migrated_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payments made on replacement web plans."""
    books = open_books(spark, source)
    return absorption.migrated_transactions(
        payments(books.raw.read("raw_transactions")),
        books.subscription_records,
        _replacement_plans(books, absorption.WEB),
        books.settings.absorbing_realm,
    )


def _load_migration(books: Books) -> reconciliation.Migration:
    return reconciliation.Migration(
        books.raw.read("migration_records"),
        books.raw.read("raw_users"),
        books.subscription_records,
        books.settings.legacy_direct_marker,
        books.settings.legacy_site,
    )


def _replacement_plans(books: Books, provider: str | None = None) -> DataFrame:
    plans_df = price_plans(books.raw.read("raw_price_plans"))
    return absorption.select_plans(
        plans_df,
        books.settings.absorbing_realm,
        books.settings.replacement_plan_names,
        provider,
    )
