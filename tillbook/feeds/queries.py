"""Batch queries over external feeds, read from a directory of raw tables or caller-supplied books."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.feeds import fx
from tillbook.models.books import Source, open_books


def fx_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return normalized exchange rates from all stored FX API responses."""
    books = open_books(spark, source)
    return fx.normalize_fx_rates(
        books.raw.read("fx_payloads"), books.settings.fx_source_name
    )


def fx_rejected_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the FX API responses that fail validation, with the rejection reason."""
    return fx.get_rejected_responses(open_books(spark, source).raw.read("fx_payloads"))
