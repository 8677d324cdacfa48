"""Publish and refresh the feeds, finance models and control histories as catalog tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feeds.fx import FX_RATES_SCHEMA
from tillbook.feeds.store_reports import (
    EARNINGS,
    EARNINGS_PATTERN,
    SALES,
    SALES_PATTERN,
)
from tillbook.functions.sql_text import literal
from tillbook.models.books import MODEL_TABLES, Books
from tillbook.operators.reshape import union_all
from tillbook.plans.assurance import CONTROLS, run_assurance_controls
from tillbook.plans.concurrency import run_concurrently
from tillbook.plans.refresh import refresh_models
from tillbook.sources.catalog import (
    CATALOG_PREFIX,
    get_catalog_name,
    publish_table,
    resolve_table,
)
from tillbook.sources.schemas import TIMESTAMP, struct
from tillbook.sources.storage import join_path
from tillbook.streaming.fx_rates import load_fx_rates
from tillbook.streaming.reports import ingest_reports, ingest_reports_staged

SALES_TABLE = "store_report_ingest"
EARNINGS_TABLE = "store_report_staged_ingest"
RATES_TABLE = "fx_rates_daily_load"

# Initial schema of each feed table. Reports may add columns through schema evolution.
FEEDS = {
    SALES_TABLE: struct(SALES, load_timestamp=TIMESTAMP),
    EARNINGS_TABLE: struct(EARNINGS, load_timestamp=TIMESTAMP),
    RATES_TABLE: FX_RATES_SCHEMA,
}

TABLE_KINDS = {
    **dict.fromkeys(FEEDS, "FEED"),
    **{table.name: "MODEL" for table in MODEL_TABLES.values()},
    **dict.fromkeys(CONTROLS, "CONTROL"),
}

# Key column for distinct counts. Tables not listed here use user_id.
SUBJECT_KEY_COLUMNS = {
    SALES_TABLE: "Order_Ref",
    EARNINGS_TABLE: "Order_Ref",
    RATES_TABLE: "rate_date",
    "plan_catalog": "price_plan_id",
}


def publish_finance_catalog(
    books: Books, reports_dir: str, database: str, state_dir: str, run_time: datetime
) -> None:
    """Refresh the sixteen tables in ``database``, creating anything that is missing.

    The feeds are loaded incrementally from ``reports_dir`` and the FX rate responses. In parallel,
    the models are overwritten, then the controls run against them and append to their history tables.
    To recover from an interruption, rerun with the same ``state_dir`` and ``run_time``.
    """
    spark = books.spark
    target = CATALOG_PREFIX + database
    for name, schema in FEEDS.items():
        publish_table(spark, resolve_table(target, name), schema, grows=True)

    def get_sink_args(feed: str) -> dict[str, str]:
        return {
            "target": resolve_table(target, feed),
            "checkpoint": join_path(state_dir, feed),
        }

    staging_dir = join_path(state_dir, "earnings_stage")
    rates_dir = join_path(state_dir, "rate_files")
    load_rates = partial(
        load_fx_rates,
        books.raw.read("fx_payloads"),
        source_name=books.settings.fx_source_name,
    )
    steps = {
        "sales": partial(
            ingest_reports,
            spark,
            reports_dir,
            SALES_PATTERN,
            type_hints=SALES,
            **get_sink_args(SALES_TABLE),
        ),
        "earnings": partial(
            ingest_reports_staged,
            spark,
            reports_dir,
            EARNINGS_PATTERN,
            staging_dir,
            type_hints=EARNINGS,
            **get_sink_args(EARNINGS_TABLE),
        ),
        "rates": partial(load_rates, rates_dir, **get_sink_args(RATES_TABLE)),
        "books": lambda: run_assurance_controls(
            refresh_models(books, target), target, run_time
        ),
    }
    run_concurrently(spark, steps, lambda name: steps[name]())


def describe_catalog(spark: SparkSession, database: str) -> DataFrame:
    """Count the rows and distinct keys in each published table, reading it by its catalog name."""

    def read_keys(name: str) -> DataFrame:
        df = spark.table(
            get_catalog_name(resolve_table(CATALOG_PREFIX + database, name))
        )
        key_column = SUBJECT_KEY_COLUMNS.get(name, "user_id")
        return df.selectExpr(
            f"{literal(name)} AS table_name",
            f"string({key_column}) AS subject",
            "1 AS found",
        )

    table_names_df = spark.range(1).select(
        F.explode(F.lit(list(TABLE_KINDS))).alias("table_name")
    )
    kind_by_table = F.create_map(
        *(F.lit(value) for pair in TABLE_KINDS.items() for value in pair)
    )
    return (
        union_all([*map(read_keys, TABLE_KINDS), table_names_df])
        .groupBy("table_name", kind_by_table[F.col("table_name")].alias("table_kind"))
        .agg(
            F.count("found").alias("row_count"),
            F.count_distinct("subject").alias("id_count"),
        )
    )
