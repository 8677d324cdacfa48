"""Payment events: one typed row per payment state transition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.sql_text import coalesce_sql, alias_expressions
from tillbook.functions.text import names
from tillbook.models.event_rules import Rules, audit_rules, current_rules, legacy_rules
from tillbook.operators.ranking import deduplicate, latest_per_key
from tillbook.operators.reshape import first_element_exprs, project
from tillbook.sources.regional import flatten_entity
from tillbook.sources.schemas import TRANSACTION

EVENT_KEY = ("transaction_id", "transition_index")

EVENT_COLUMNS = names("""
    transaction_id transition_index event_id original_transaction_id event_type realm x_tenant
    x_user_home_market region user_id created occurred source_type source_reference billed_minor
    tax_minor currency_code tax_rate tax_description tax_country provider_reference reason
    refund_source payment_provider payment_type payment_method_id legacy_exporting_source
    number_of_installments merchant_account service_start service_end next_retry
""")

_LEADING_COLUMNS = names("""
    event_id original_transaction_id event_type region realm user_id created occurred source_type
    source_reference
""")
_TRAILING_COLUMNS = names("""
    provider_reference reason refund_source payment_provider payment_type payment_method_id
    merchant_account service_start service_end next_retry
""")

FLAT_EVENT_COLUMNS = names("""
    event_id original_transaction_id tenant home_region user_id created occurred source_type
    source_reference billed_minor tax_minor currency_code tax_rate tax_description tax_country
    event_type provider_reference payment_method_id legacy_exporting_source number_of_installments
    merchant_account service_start service_end next_retry
""")

_FIELDS = dict(first_element_exprs(TRANSACTION))
_TRANSITION_FIELDS = dict(
    first_element_exprs(
        TRANSACTION["stateTransitions"].dataType.elementType,
        "stateTransitions",
        "transition",
    )
)
_PAYMENT_FIELDS = {
    path: expr for path, expr in _FIELDS.items() if path not in _TRANSITION_FIELDS
}
_EXPLODE_TRANSITIONS = "posexplode_outer(stateTransitions) AS (position, transition)"
_TRANSITION_INDEX = "coalesce(position, 0)"


def flat_field(path: str) -> str:
    """Return the column name for a transaction field in a fully flattened table."""
    return path.replace(".", "_")


def nested_field(path: str) -> str:
    """Return the expression for a transaction field in the output of :func:`explode_transitions`."""
    return _TRANSITION_FIELDS.get(path) or flat_field(path)


def transaction_records(
    raw_transactions: DataFrame, *envelope_columns: str
) -> DataFrame:
    """Return the fields of non-deleted transactions. A null id falls back to the message key."""
    records = flatten_entity(
        raw_transactions, "transaction", "message_key", *envelope_columns
    )
    return records.withColumn("id", F.coalesce("id", "message_key"))


def flatten_payment_messages(
    raw_transactions: DataFrame, with_key: bool = False
) -> DataFrame:
    """Return one row per message, with flattened payment fields and the ``stateTransitions`` array.

    Only the first item and tax component are used, to avoid fan-out. This is much more compact than
    events, which each repeat the payment fields. Set ``with_key`` to include ``message_key``.
    """
    envelope_columns = (
        "region",
        "x_tenant",
        "x_user_home_market",
        *(["message_key"] if with_key else []),
    )
    payment_columns = (
        f"{expr} AS {flat_field(path)}" for path, expr in _PAYMENT_FIELDS.items()
    )
    messages = transaction_records(
        raw_transactions, "source_region AS region", "kafka_headers.*"
    )
    return messages.selectExpr(*envelope_columns, *payment_columns, "stateTransitions")


def explode_transitions(raw_transactions: DataFrame) -> DataFrame:
    """Explode flattened payments to one row per ``transition``, or one null transition if there are none."""
    return flatten_payment_messages(raw_transactions).selectExpr(
        "*", _EXPLODE_TRANSITIONS
    )


def apply_rules(
    raw_transactions: DataFrame, rules: Rules, columns: Sequence[str]
) -> DataFrame:
    """Apply the rules to every transition of every message and select the given columns."""
    return project(
        explode_transitions(raw_transactions),
        columns,
        transition_index=_TRANSITION_INDEX,
        **rules,
    )


def payments_to_events(payments_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert :func:`flatten_payment_messages` output to events, passing through ``extra_columns``."""
    transitions = payments_df.selectExpr("*", _EXPLODE_TRANSITIONS)
    rules = current_rules(nested_field)
    return project(
        transitions,
        (*EVENT_COLUMNS, *extra_columns),
        transition_index=_TRANSITION_INDEX,
        **rules,
    )


def events_with_duplicates(raw_transactions: DataFrame) -> DataFrame:
    """Return the events of every message, including duplicates from redelivered messages.

    Requires no shuffle and supports streaming. Use it wherever duplicates cannot affect
    the result: distinct rows, distinct counts, minima and maxima.
    """
    return payments_to_events(flatten_payment_messages(raw_transactions))


def deduplicate_events(events: DataFrame, *partition_columns: str) -> DataFrame:
    """Remove duplicate events.

    Duplicates are identical in every column, so adding columns to the key does not change the result.
    It lets Spark push common filters on time, type and region below the shuffle. No shuffle is needed
    if the events are already partitioned by ``partition_columns``.
    """
    dedup_columns = (
        "created",
        *EVENT_KEY,
        "occurred",
        "service_start",
        "event_type",
        "region",
    )
    return deduplicate(events, (*partition_columns, *dedup_columns))


def deduplicate_with_shared_shuffle(
    events: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate events so several consumers share one scan. Non-key columns outside ``columns`` become null.

    Spark reuses a shuffle only if its plan is identical for all consumers. The events are shuffled as
    a single struct, which blocks each consumer's predicate pushdown and column pruning.
    """
    deduplicated = latest_per_key(
        events.select(*EVENT_KEY, *columns), EVENT_KEY, ["transition_index"]
    )
    return deduplicated.unionByName(events.limit(0), allowMissingColumns=True)


def payment_events(raw_transactions: DataFrame) -> DataFrame:
    """Return one row per transition with its type, ids, signed minor-unit amounts, tax and service period."""
    return deduplicate_events(events_with_duplicates(raw_transactions))


def legacy_events_with_duplicates(raw_transactions: DataFrame) -> DataFrame:
    """Return events like :func:`events_with_duplicates`, but using the legacy rules."""
    return apply_rules(raw_transactions, legacy_rules(nested_field), EVENT_COLUMNS)


def payment_events_legacy(raw_transactions: DataFrame) -> DataFrame:
    """Return distinct events using the legacy sign, currency and tax rules."""
    amount_columns = names(
        "billed_minor currency_code tax_minor tax_description tax_rate tax_country"
    )
    events = legacy_events_with_duplicates(raw_transactions)
    return events.selectExpr(
        *_LEADING_COLUMNS, *amount_columns, *_TRAILING_COLUMNS
    ).distinct()


def payment_events_wide(raw_transactions: DataFrame) -> DataFrame:
    """Return distinct events for auditing, with separate amount columns for the payment and each reversal."""
    raw_amount_rules = audit_rules(nested_field)
    tax_columns = ("currency_code", "tax_rate", "tax_description")
    columns = (*_LEADING_COLUMNS, *tax_columns, *raw_amount_rules, *_TRAILING_COLUMNS)
    return apply_rules(
        raw_transactions, current_rules(nested_field) | raw_amount_rules, columns
    ).distinct()


def payment_events_flat(flat: DataFrame) -> DataFrame:
    """Build one event per row from fully flattened transactions.

    Flattening repeats a transition for every item and tax component, so these amounts must not be
    summed. Rows from market tables take the tenant and home region from their headers, falling back
    to the envelope. Existing region and platform columns are preserved.
    """
    rules = current_rules(flat_field)
    input_columns = set(flat.columns)
    if "x_tenant" in input_columns:
        flat = flat.withColumn("id", F.coalesce("id", "message_key"))
        rules["tenant"] = coalesce_sql("x_tenant", "tenant")
        rules["home_region"] = coalesce_sql("x_user_home_market", "market")
    output_columns = ("transaction_id", *FLAT_EVENT_COLUMNS, "region", "platform")
    return project(
        flat,
        [name for name in output_columns if name in input_columns | rules.keys()],
        **rules,
    )


def payments(raw_transactions: DataFrame) -> DataFrame:
    """Return one row per transaction with its foreign keys, regardless of payment state."""
    reference_columns = alias_expressions(
        transaction_id="id",
        region="source_region",
        user_id="userId",
        source_reference="source.reference",
        payment_method_id="paymentMethodId",
    )
    records = transaction_records(raw_transactions, "source_region")
    return deduplicate(
        records.selectExpr("realm", "created", *reference_columns),
        ("created", "transaction_id", "realm"),
    )
