"""Incremental appends to the ledger as transactions arrive, avoiding a full rebuild."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.models.books import Books
from tillbook.models.events import flatten_payment_messages
from tillbook.models.ledger import ACCOUNT_KEY, bucket_events
from tillbook.models.schemas import LEDGER
from tillbook.operators.bundles import count_by_key
from tillbook.operators.joins import can_broadcast
from tillbook.sources.schemas import LEAN_TRANSACTIONS
from tillbook.streaming.runner import BatchHandler, run_foreach_batch
from tillbook.streaming.sinks import append_batch, batch_table, first_arrivals


def append_ledger(
    books: Books, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append the ledger lines of new transactions to the target."""
    table = batch_table(books.spark, target, LEDGER)
    return start_ledger_stream(books, partial(append_batch, table), checkpoint, every)


def read_appended_ledger(spark: SparkSession, target: str) -> DataFrame:
    """Read the ledger lines written by :func:`append_ledger`."""
    return batch_table(spark, target, LEDGER).read()


def start_ledger_stream(
    books: Books, handler: BatchHandler, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Pass the ledger lines of each micro-batch of deduplicated transactions to a handler.

    A message can be redelivered at any time, so every key is kept in state. Lines are enriched with
    the subscription, plan and payment method in ``books`` as of processing time. Books backed by
    stored models are cheaper, but only as fresh as their last refresh; a batch that reads an
    incomplete refresh fails, and is retried when the stream restarts.
    """
    transactions = books.raw.read_stream("raw_transactions", LEAN_TRANSACTIONS)
    new_payments = first_arrivals(
        flatten_payment_messages(transactions, with_key=True), ["message_key"]
    ).drop("message_key")

    def process_batch(payments: DataFrame, batch_id: int) -> None:
        current_books = books.reopened()
        accounts = count_by_key(payments.persist(), ACCOUNT_KEY).persist()
        try:
            # Pre-filter so that a small batch does not shuffle all subscriptions and payment methods.
            batch_books = (
                _filter_books_by_accounts(accounts, current_books)
                if can_broadcast(books.spark, accounts.count())
                else current_books
            )
            handler(batch_books.ledger_of(*bucket_events(payments, accounts)), batch_id)
        finally:
            accounts.unpersist()
            payments.unpersist()

    return run_foreach_batch(new_payments, process_batch, checkpoint, every)


def _filter_books_by_accounts(accounts: DataFrame, books: Books) -> Books:
    def semi_join_accounts(
        df: DataFrame, join_key: str, account_column: str
    ) -> DataFrame:
        return df.join(
            F.broadcast(accounts.selectExpr(f"{account_column} AS {join_key}")),
            join_key,
            "left_semi",
        )

    subscription_key, payment_method_key = ACCOUNT_KEY
    return books.using(
        subscriptions=semi_join_accounts(
            books.subscriptions, "global_subscription_id", subscription_key
        ),
        payment_methods=semi_join_accounts(
            books.payment_methods, "payment_method_id", payment_method_key
        ),
    )
