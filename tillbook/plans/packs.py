"""Packs of checks and reports that are written together, partitioned by region."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.controls import queries as controls
from tillbook.functions.sql_text import literal
from tillbook.models.books import Books
from tillbook.operators.reshape import union_all
from tillbook.plans.concurrency import run_concurrently
from tillbook.plans.refresh import staged
from tillbook.reports import queries as reports
from tillbook.sources.regional import REGIONS
from tillbook.sources.storage import materialize, store_table

Pack = Mapping[str, Callable[[SparkSession, Books], DataFrame]]

LAUNCH_CHECKS: Pack = {
    "daily_payment_volume": controls.daily_payment_volume,
    "subscriptions_in_grace": controls.subscriptions_in_grace,
    "recurring_billing_by_hour": controls.recurring_billing_by_hour,
    "duplicate_charges": controls.duplicate_charges,
    "duplicate_subscription_detail": controls.duplicate_subscription_detail,
    "instant_debit_settlements": controls.instant_debit_settlements,
    "suspected_test_subscriptions": controls.suspected_test_subscriptions,
    "refunds_due_test_accounts": controls.refunds_due_test_accounts,
    "live_addons": controls.live_addons,
}

FINANCE_REPORTS: Pack = {
    "royalties_report": reports.royalties_report,
    "subscriber_summary": reports.subscriber_summary,
    "subscriber_detail": reports.subscriber_detail,
    "transaction_summary": reports.transaction_summary,
    "transaction_detail": reports.transaction_detail,
    "price_change_summary": reports.price_change_summary,
    "price_change_detail": reports.price_change_detail,
}

# Columns that hold the item count of an aggregated row. Rows without such a column count as one item.
ITEM_COUNT_COLUMNS = ("quantity", "subscription_count")


def write_pack(books: Books, pack: Pack, target: str) -> dict[str, DataFrame]:
    """Overwrite a pack's tables in ``target``, partitioned by region, and return them.

    All tables are computed from one snapshot of the ledger and subscription status, using the
    as-of date, cutoffs and markers in ``books.settings``.
    """
    with staged(books) as snapshot:
        snapshot = snapshot.using(status=materialize(snapshot.status))

        def write_table(name: str) -> DataFrame:
            return store_table(
                pack[name](snapshot.spark, snapshot),
                target,
                name,
                ["region"],
                compact=True,
            )

        return run_concurrently(snapshot.spark, pack, write_table)


def summarize_pack(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and items per table ``name`` and region. Regions with no rows get zero counts."""

    def select_counts(name: str) -> DataFrame:
        count_expr = next(
            (column for column in ITEM_COUNT_COLUMNS if column in tables[name].columns),
            "1L",
        )
        return tables[name].selectExpr(
            f"{literal(name)} AS name",
            "region",
            "1L AS row_count",
            f"{count_expr} AS item_count",
        )

    zero_counts_df = (
        spark.range(1)
        .select(F.explode(F.lit(list(tables))).alias("name"))
        .withColumn("region", F.explode(F.lit(list(REGIONS))))
        .selectExpr("*", "0L AS row_count", "0L AS item_count")
    )
    return (
        union_all([*map(select_counts, tables), zero_counts_df])
        .groupBy("name", "region")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("item_count").alias("item_count"),
        )
    )
