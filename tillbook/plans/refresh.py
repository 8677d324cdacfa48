"""Full refresh of the five finance model tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from tillbook.functions.sql_text import literal, alias_expressions
from tillbook.models.books import MODEL_TABLES, Books, refresh_marker_path
from tillbook.operators.reshape import union_all
from tillbook.plans.concurrency import run_concurrently
from tillbook.session import sortable_splits
from tillbook.sources.storage import scratch_folder, write_text_file

# The models in each step depend on tables written by earlier steps.
BUILD_ORDER = (("plans", "users", "payment_methods"), ("subscriptions",), ("ledger",))


def refresh_models(books: Books, target: str, with_ledger: bool = True) -> Books:
    """Rebuild the five tables in a directory or database from raw data and return ``Books`` backed by them.

    Each raw table is read once. Readers reject all tables until the refresh completes, so old and new
    data are never mixed. If interrupted, rerun the refresh. Payment streams do not need the ledger.
    """
    marker_path = refresh_marker_path(books.spark, target)
    write_text_file(books.spark, marker_path, "")
    books = Books(books.raw, books.settings)
    # Set the config once: models in a step are written concurrently and would otherwise reset it for each other.
    with sortable_splits(books.spark):
        for models in BUILD_ORDER if with_ledger else BUILD_ORDER[:-1]:
            books = books.using(
                **run_concurrently(
                    books.spark, models, partial(books.store, target=target)
                )
            )
    write_text_file(books.spark, marker_path, " ".join(books.stored))
    return Books(books.raw, books.settings, books.stored, target)


@contextmanager
def staged(books: Books) -> Iterator[Books]:
    """Materialize the models for the duration of a job, so all outputs share one input snapshot and
    the ledger is computed once. If all models are already stored, yield ``books`` unchanged.
    """
    if MODEL_TABLES.keys() <= books.stored.keys():
        yield books
        return
    with scratch_folder(books.spark, "staged-models") as staging_dir:
        yield refresh_models(books, staging_dir)


def describe_models(books: Books) -> DataFrame:
    """Count the rows, distinct IDs (first column) and distinct users in each of the five model tables."""

    def compute_counts(model: str) -> DataFrame:
        name, schema, _ = MODEL_TABLES[model]
        user_count_expr = (
            "count(DISTINCT user_id)"
            if "user_id" in schema.names
            else "CAST(NULL AS BIGINT)"
        )
        return getattr(books, model).selectExpr(
            *alias_expressions(
                table_name=literal(name),
                row_count="count(*)",
                id_count=f"count(DISTINCT {schema.names[0]})",
                user_count=user_count_expr,
            )
        )

    return union_all(map(compute_counts, MODEL_TABLES))
