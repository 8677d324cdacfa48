"""Batch jobs exposed as queries. Each runs its job and returns a summary of its output.

If ``target`` is omitted, tables are written to a unique path in the cluster's shared directory.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.sql_text import literal
from tillbook.models.books import Source, open_books
from tillbook.models.events import FLAT_EVENT_COLUMNS
from tillbook.operators.reshape import flatten_nested, union_all
from tillbook.plans import assurance, entities, packs, refresh, views
from tillbook.sources.storage import make_unique_path

# ID column of each entity that is partitioned by region and platform.
ENTITY_IDS = {
    "user": "userId",
    "subscription": "globalSubscriptionId",
    "paymentMethod": "id",
    "transaction": "transaction_id",
}

ASSURANCE_SCHEDULE = (time(6), time(18))

SETTLED_BY_STATUS_SQL = """
    WITH settled AS (
        SELECT region, currency_code, global_subscription_id,
               count(*) AS lines, sum(CAST(rint(billed_amount * 100) AS BIGINT)) AS cents
        FROM ledger
        WHERE event_type IN ('SUCCESSFUL', 'REFUNDED', 'CHARGEBACK')
        GROUP BY ALL
    )
    SELECT settled.region, currency_code, status.status, last_charge_result,
           count(*) AS subscription_count,
           sum(lines) AS line_count,
           sum(cents) / 100 AS total_charged
    FROM settled JOIN status USING (global_subscription_id)
    GROUP BY ALL
"""


def finance_models_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the five model tables and return their row, ID and user counts."""
    target = target or make_unique_path(spark, "models")
    return refresh.describe_models(
        refresh.refresh_models(open_books(spark, source), target)
    )


def entity_tables_build(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the four regional entity tables and return their row and ID counts per partition."""
    read_table = open_books(spark, source).raw.read_named
    target = target or make_unique_path(spark, "entities")
    tables = entities.build_entities(
        spark, entities.Environment.load(), read_table, target, ENTITY_IDS
    )
    ids_df = union_all(
        tables[name].selectExpr(
            f"{literal(name)} AS entity", "region", "platform", f"{id_column} AS id"
        )
        for name, id_column in ENTITY_IDS.items()
    )
    return ids_df.groupBy("entity", "region", "platform").agg(
        F.count("*").alias("row_count"), F.count_distinct("id").alias("id_count")
    )


def payment_events_flat(spark: SparkSession, source: Source) -> DataFrame:
    """Return payment events from the fully flattened market tables. Their amounts must not be summed."""
    read_table = open_books(spark, source).raw.read_named
    events_df = entities.flatten_entity(
        entities.Environment.load(), "payments_v1", read_table
    )
    return events_df.selectExpr(*FLAT_EVENT_COLUMNS)


def payments_v2_build(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Union and flatten the v2 payment market tables, then write and return the result."""
    read_table = open_books(spark, source).raw.read_named
    target = target or make_unique_path(spark, "entities")
    name = "payments_v2"
    return entities.build_entities(
        spark, entities.Environment.load(), read_table, target, [name]
    )[name]


def plan_catalog_flat(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Join the flattened plans, products and campaigns, then write and return the result."""
    read_table = open_books(spark, source).raw.read_named
    target = target or make_unique_path(spark, "entities")
    return entities.build_flat_catalog(entities.Environment.load(), read_table, target)


def flatten_nested_records(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the payment attempt log and shorten the service period column names."""
    period_prefix = "unpacked_value_transaction_items_subscriptionDetails_servicePeriod"
    flat_df = flatten_nested(
        open_books(spark, source).raw.read_as_landed("payment_attempts")
    )
    return flat_df.withColumnsRenamed(
        {
            f"{period_prefix}_startDate": "service_start",
            f"{period_prefix}_endDate": "service_end",
        }
    )


def assurance_controls_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    schedule: Sequence[time] = ASSURANCE_SCHEDULE,
) -> DataFrame:
    """Record the as-of date's scheduled runs of the eight controls and return counts for every run."""
    target = target or make_unique_path(spark, "assurance")
    with refresh.staged(open_books(spark, source)) as books:
        for time_of_day in schedule:
            run_time = datetime.combine(books.settings.as_of, time_of_day, UTC)
            assurance.run_assurance_controls(books, target, run_time)
    return assurance.describe_control_runs(spark, target)


def launch_controls_run(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the launch and billing check results and return row counts per check and region."""
    target = target or make_unique_path(spark, "launch-checks")
    tables = packs.write_pack(open_books(spark, source), packs.LAUNCH_CHECKS, target)
    return packs.summarize_pack(spark, tables).selectExpr(
        "name AS check_name", "region", "row_count"
    )


def finance_reports_run(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the monthly finance reports and return row and item counts per report and region."""
    target = target or make_unique_path(spark, "finance-reports")
    tables = packs.write_pack(open_books(spark, source), packs.FINANCE_REPORTS, target)
    return packs.summarize_pack(spark, tables).withColumnRenamed("name", "report")


def finance_views_sql(
    spark: SparkSession,
    source: Source,
    sql: str = SETTLED_BY_STATUS_SQL,
    region: str | None = None,
) -> DataFrame:
    """Run SQL against the finance views. Defaults to settled amounts by status and last charge result."""
    return views.query_finance_views(open_books(spark, source), sql, region)
