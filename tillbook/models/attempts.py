"""Payment collection attempts logged by the payment service."""

from pyspark.sql import DataFrame

from tillbook.functions.sql_text import (
    any_not_null_sql,
    case_when_sql,
    coalesce_sql,
    literal,
    alias_expressions,
)

SOFT_FAILURE = "SOFT_FAILURE"
HARD_FAILURE = "HARD_FAILURE"

# Failure kind for each failed outcome, in order of precedence. Soft failures are retried.
FAILURE_KINDS = {
    "failedRetryably": SOFT_FAILURE,
    "failedTerminally": HARD_FAILURE,
    "exhaustedRetries": HARD_FAILURE,
}


def attempt_log(payment_attempts: DataFrame) -> DataFrame:
    """Flatten each log entry to one row. Only entries with a reason count as failures. Supports streaming."""
    kind_by_path = {
        f"unpacked_value.{outcome}.state.reason": kind
        for outcome, kind in FAILURE_KINDS.items()
    }
    payment_path = "unpacked_value.transaction"
    period_path = f"{payment_path}.items.subscriptionDetails.servicePeriod"
    columns = alias_expressions(
        transaction_id=f"{payment_path}.id",
        invoice_id=f"{payment_path}.invoiceId",
        created=f"{payment_path}.created",
        service_start=f"get({period_path}.startDate, 0)",
        service_end=f"get({period_path}.endDate, 0)",
        has_history=f"isnotnull({payment_path}.currentState) AND isnotnull({payment_path}.stateTransitions)",
        failure_kind=case_when_sql(
            (any_not_null_sql([path]), literal(kind))
            for path, kind in kind_by_path.items()
        ),
        failure_reason=coalesce_sql(*kind_by_path),
    )
    return payment_attempts.selectExpr("user_id", "updated_at", *columns)
