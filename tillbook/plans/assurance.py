"""Run the revenue-assurance controls and record the exceptions from each run."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.controls import queries
from tillbook.functions.sql_text import literal
from tillbook.functions.times import instant, timestamp_literal_sql
from tillbook.models.books import Books
from tillbook.models.schemas import LEDGER, SUBSCRIPTIONS
from tillbook.operators.reshape import union_all
from tillbook.plans.concurrency import run_concurrently
from tillbook.plans.refresh import staged
from tillbook.sources.catalog import (
    resolve_table_location,
    publish_table,
    resolve_table,
)
from tillbook.sources.history import HistoryTable
from tillbook.sources.schemas import (
    DAY,
    DOUBLE,
    BOOLEAN,
    INT,
    STRING,
    TIMESTAMP,
    struct_array,
    struct,
)

RUN_LABEL_FORMAT = "%Y%m%dT%H%M%S.%fZ"


class Control(NamedTuple):
    """A control query and its history table schema, which stays fixed even if the query's output changes."""

    find: Callable[[SparkSession, Books], DataFrame]
    schema: StructType


# Three controls retain every stored column of the flagged rows, not just their default output columns.
CONTROLS = {
    "duplicate_charge_evidence": Control(
        queries.duplicate_charge_evidence,
        struct(
            region=STRING,
            user_id=STRING,
            created_day=DAY,
            invoice_start_day=DAY,
            product_name=STRING,
            plan_price=DOUBLE,
            transactions_detail=struct_array(
                event_id=STRING,
                provider_reference=STRING,
                plan_market=STRING,
                billed_amount=DOUBLE,
            ),
            charge_count=INT,
            charged_amount=DOUBLE,
            refunds_count=INT,
            total_refunded=DOUBLE,
        ),
    ),
    "duplicate_subscriptions": Control(
        queries.duplicate_subscriptions,
        struct(
            region=STRING,
            user_id=STRING,
            subscription_details=struct_array(
                product_name=STRING,
                status=STRING,
                start_date=STRING,
                global_subscription_id=STRING,
            ),
            subscription_count=INT,
        ),
    ),
    "unbilled_subscriptions": Control(
        queries.unbilled_subscriptions,
        struct(
            global_subscription_id=STRING,
            tenant=STRING,
            realm=STRING,
            region=STRING,
            status=STRING,
            provider_type=STRING,
            provider_name=STRING,
            direct_subscription_type=STRING,
            plan_market=STRING,
            product_type=STRING,
            bundle=BOOLEAN,
            product_name=STRING,
            tier_type=STRING,
            internal_name=STRING,
            price_plan_type=STRING,
            payment_period=STRING,
            period_frequency=INT,
            plan_price=DOUBLE,
            plan_currency=STRING,
            start_day=DAY,
            direct_affiliate_start_day=DAY,
            next_renewal_day=DAY,
            next_retry_day=DAY,
            base_subscription_id=STRING,
            previous_subscription_global_id=STRING,
            user_id=STRING,
            email=STRING,
            registered_day=DAY,
            last_login_day=DAY,
            last_charge_result=STRING,
            last_charge_created_day=DAY,
            last_charge_occurred_day=DAY,
            last_invoice_start_day=DAY,
            last_invoice_end_day=DAY,
        ),
    ),
    "renewal_date_anomalies": Control(
        queries.renewal_date_anomalies,
        struct(
            global_subscription_id=STRING,
            user_id=STRING,
            realm=STRING,
            region=STRING,
            plan_market=STRING,
            provider_type=STRING,
            provider_name=STRING,
            subscribed_in_site=STRING,
            status=STRING,
            start_day=DAY,
            next_retry_day=DAY,
            product_type=STRING,
            tier_type=STRING,
            product_name=STRING,
            payment_period=STRING,
            instalment_type=STRING,
            period_frequency=INT,
            next_renewal_day=DAY,
            next_renewal_check=STRING,
        ),
    ),
    "overbilled_charges": Control(
        partial(queries.overbilled_charges, shown=LEDGER),
        struct(LEDGER, refunded_transaction_id=STRING, total_refunded=DOUBLE),
    ),
    "addons_without_base": Control(
        partial(queries.addons_without_base, shown=SUBSCRIPTIONS), SUBSCRIPTIONS
    ),
    "addons_on_terminated_base": Control(
        queries.addons_on_terminated_base,
        struct(
            add_on_sub_id=STRING,
            region=STRING,
            add_on_provider_type=STRING,
            add_on_product_type=STRING,
            add_on_status=STRING,
            base_provider_type=STRING,
            base_product_type=STRING,
            base_status=STRING,
            base_termination_code=STRING,
            base_sub_id=STRING,
            user_id=STRING,
        ),
    ),
    "partner_addon_partial_refunds": Control(
        partial(queries.partner_addon_partial_refunds, shown=LEDGER), LEDGER
    ),
}


def control_history(
    spark: SparkSession, target: str, control_name: str
) -> HistoryTable:
    """Return a control's history table, with ``run_timestamp`` followed by the control's columns."""
    schema = struct(struct(run_timestamp=TIMESTAMP), CONTROLS[control_name].schema)
    return HistoryTable(
        spark,
        resolve_table_location(spark, resolve_table(target, control_name)),
        schema,
        unit="run",
    )


def record_control_run(
    exceptions_df: DataFrame,
    control_name: str,
    target: str,
    run_time: datetime,
    reset: bool = False,
) -> None:
    """Append a control's exceptions to its history with the run timestamp; ``reset`` truncates it first.

    Rerunning with the same ``run_time`` overwrites only that run's rows.
    """
    history = control_history(exceptions_df.sparkSession, target, control_name)
    if reset:
        history.clear()
    timestamped_df = exceptions_df.selectExpr(
        f"{timestamp_literal_sql(run_time)} AS run_timestamp", "*"
    )
    history.write(timestamped_df, instant(run_time).strftime(RUN_LABEL_FORMAT))
    publish_table(history.spark, resolve_table(target, control_name), history.schema)


def run_assurance_controls(
    books: Books, target: str, run_time: datetime, reset: bool = False
) -> None:
    """Run all eight controls against one snapshot of the models, using the configured as-of date."""
    with staged(books) as snapshot:

        def run_control(control_name: str) -> None:
            exceptions_df = CONTROLS[control_name].find(snapshot.spark, snapshot)
            record_control_run(exceptions_df, control_name, target, run_time, reset)

        run_concurrently(snapshot.spark, CONTROLS, run_control)


def describe_control_runs(spark: SparkSession, target: str) -> DataFrame:
    """Count exceptions and affected users per recorded run, including runs with no exceptions."""
    dfs = []
    for control_name in CONTROLS:
        history = control_history(spark, target, control_name)
        labels = history.labels()
        run_times = [
            datetime.strptime(label, RUN_LABEL_FORMAT).replace(tzinfo=UTC)
            for label in labels
        ]
        runs_df = spark.range(1).select(
            F.explode(F.lit(run_times).cast("array<timestamp>"))
        )
        control_expr = f"{literal(control_name)} AS control"
        dfs.append(
            history.read(labels).selectExpr(
                control_expr, "run_timestamp", "user_id", "1 AS found"
            )
        )
        dfs.append(
            runs_df.selectExpr(control_expr, "col AS run_timestamp", "0 AS found")
        )
    return (
        union_all(dfs)
        .groupBy("control", "run_timestamp")
        .agg(
            F.sum("found").alias("exception_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
