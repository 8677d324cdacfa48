"""Expose the finance models as SQL views for ad hoc analysis."""

from pyspark.sql import DataFrame

from tillbook.functions.text import isin_optional
from tillbook.models.books import Books
from tillbook.operators.joins import allow_skew_split

VIEWS = ("plans", "subscriptions", "events", "status", "ledger")


def register_finance_views(books: Books, region: str | None = None) -> None:
    """Create or replace a temporary view for each model in :data:`VIEWS`.

    If ``region`` is given, the views are filtered to it. Plans are global and never filtered.
    """
    for name in VIEWS:
        df = getattr(books, name)
        if region and name != "plans":
            df = df.filter(isin_optional("region", [region.upper()]))
        # A query that groups by subscription must not prevent skew splitting in the view's own joins.
        allow_skew_split(df).createOrReplaceTempView(name)


def query_finance_views(books: Books, sql: str, region: str | None = None) -> DataFrame:
    """Register the finance views and run a SQL query against them."""
    register_finance_views(books, region)
    return books.spark.sql(sql)
