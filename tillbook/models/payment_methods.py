"""Payment methods: card details, location and status, from a log of changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.sql_text import (
    any_not_null_sql,
    case_when_sql,
    literal,
    alias_expressions,
    strip_enum_prefix_sql,
)
from tillbook.functions.text import exclude_columns, names, to_snake_case
from tillbook.functions.times import utc_day_sql
from tillbook.models.schemas import PAYMENT_METHODS
from tillbook.operators.reshape import leaf_fields
from tillbook.sources.regional import flatten_entity
from tillbook.sources.schemas import PAYMENT_METHOD

# The states of a payment method. If a message has several, the earliest in this list counts.
METHOD_STATES = (
    "pending",
    "valid",
    "invalid",
    "expired",
    "canceled",
    "deleted",
    "timedOut",
)

# Providers send these in any case, and reports group by them.
UPPERCASE_COLUMNS = names("""
    country_code card_provider card_payment_method card_issuing_bank funding_source
    country_iso subdivision_iso city
""")


def payment_method_versions(raw_payment_methods: DataFrame) -> DataFrame:
    """One flat row per message, with its ``broker_offset``. Works on streams as well."""
    columns = {
        to_snake_case(path[-1:]): ".".join(path)
        for path, _ in leaf_fields(PAYMENT_METHOD)
    }
    columns |= {name: f"upper({columns[name]})" for name in UPPERCASE_COLUMNS}
    states = [
        (
            any_not_null_sql([f"currentState.{state}"]),
            literal(to_snake_case([state]).upper()),
        )
        for state in METHOD_STATES
    ]
    expiry_day = utc_day_sql("timestamp_seconds(cardDetails.cardExpiry)")
    columns.update(
        payment_method_id="id",
        tenant="tenant",
        payment_provider=strip_enum_prefix_sql("provider", "PAYMENT_PROVIDER_"),
        payment_method_type="type",
        card_expiry=f"date_format({expiry_day}, 'yyyy-MM')",
        status=case_when_sql(states, literal("CREATED")),
        record_created="created",
        record_updated="currentState.occurred",
    )
    methods = flatten_entity(
        raw_payment_methods, "paymentMethod", "tenant", "broker_offset", key="id"
    )
    wanted = {name: columns[name] for name in PAYMENT_METHODS.names}
    return methods.selectExpr(*alias_expressions(**wanted), "broker_offset")


def payment_methods(raw_payment_methods: DataFrame) -> DataFrame:
    """One row per payment method, from the last message that arrived for it.

    Tombstones delete nothing: old payments still name the method. Each column is aggregated on its
    own, so that a reader of two columns scans and shuffles only those two.
    """
    latest = (
        F.expr(f"max_by({column}, broker_offset) AS {column}")
        for column in exclude_columns(PAYMENT_METHODS.names, "payment_method_id")
    )
    return (
        payment_method_versions(raw_payment_methods)
        .groupBy("payment_method_id")
        .agg(*latest)
    )
