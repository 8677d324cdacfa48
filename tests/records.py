"""Factories for raw test records. All IDs, names, addresses and amounts are synthetic."""

from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.models.books import Books
from tillbook.settings import DEFAULTS
from tillbook.sources.raw import RawTables
from tillbook.sources.schemas import RAW_SCHEMAS

NOON = "2024-08-10 12:00"


def parse_utc(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(spark: SparkSession, schema: StructType | str, rows: Sequence) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Fields missing from a dict are null."""
    if isinstance(schema, str):
        schema = RAW_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in ascending order, as tuples or as scalars when exactly one column is given."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = zip(*(column.to_pylist() for column in selected_df.toArrow().columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, _sort_key(value)) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def write_tables(base_dir: Path, **rows: Sequence[dict]) -> Path:
    """Append a Parquet file of the given rows to each named table. Other missing raw tables are created empty."""
    for name, schema in RAW_SCHEMAS.items():
        table_dir = base_dir / f"{name}.parquet"
        if name in rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            # Write to a hidden file and rename it so a running stream never reads a partial file.
            pyarrow.parquet.write_table(
                _to_arrow_table(schema, rows.get(name, [])), table_dir / ".arriving"
            )
            (table_dir / ".arriving").rename(part_file)
    return base_dir


def make_books(
    spark: SparkSession, base_dir: Path, settings=DEFAULTS, **rows: Sequence[dict]
) -> Books:
    """Build ``Books`` from the given raw rows, defaulting to one subscription on one monthly plan."""
    default_rows = {
        "raw_price_plans": [plan()],
        "raw_products": [product(), product("extra", "ADD_ON")],
        "raw_subscriptions": [make_subscription()],
    }
    return Books(
        RawTables(spark, str(write_tables(base_dir, **default_rows | rows))), settings
    )


def make_message(
    key, entity: str | None, fields: dict | None = None, region="EMEA", **envelope
) -> dict:
    """Build a broker message, or a tombstone if ``entity`` is None."""
    record = entity and {entity: fields}
    metadata = {
        "message_key": str(key),
        "source_region": region,
        "broker_time": parse_utc(NOON),
    }
    return {**metadata, "record": record, **envelope}


def product(key="basic", product_type="MAIN", **fields) -> dict:
    defaults = {
        "id": key,
        "name": key.title(),
        "productType": f"PRODUCT_TYPE_{product_type}",
    }
    return make_message(key, "product", defaults | fields)


def plan(key=1, market="SPAIN", period="MONTH", every=1, decimals=2, **fields) -> dict:
    defaults = {
        "id": key,
        "productId": "basic",
        "marketId": f"TG_MARKET_{market}",
        "price": 999,
        "period": f"PERIOD_{period}",
        "numberOfPeriodsBetweenPayments": every,
        "currencyDecimalPoints": decimals,
    }
    return make_message(key, "pricePlan", defaults | fields)


def make_subscription(
    key="s1", plan=1, status="ACTIVE", region="EMEA", renews=None, **fields
) -> dict:
    defaults = {
        "globalSubscriptionId": key,
        "userId": "u1",
        "pricePlanId": plan,
        "status": f"STATUS_{status}",
        "nextRenewalDate": parse_utc(renews),
        "direct": {"paymentProvider": "ALDER"},
    }
    return make_message(key, "subscription", defaults | fields, region)


def make_user(key="u1", **fields) -> dict:
    return make_message(key, "user", {"userId": key, **fields})


def make_payment_method(
    key="m1", offset=1, source="credit", region="EMEA", **fields
) -> dict:
    defaults = {"id": key, "cardDetails": {"fundingSource": source}}
    return make_message(
        key, "paymentMethod", defaults | fields, region, broker_offset=offset
    )


def make_amount(
    gross=None, tax=None, simple=None, currency=None, rate=None, country=None
) -> dict:
    amount_with_tax = {
        "minorAmountInclTax": gross,
        "taxMinorAmount": tax,
        "taxRateMinorUnits": rate,
        "taxationCountryCode": country,
    }
    return {
        "currencyCode": currency,
        "simpleAmount": {"minorAmount": simple},
        "amountWithTax": amount_with_tax,
    }


def make_service_period(start: str, end: str | None = None) -> dict:
    return {
        "subscriptionDetails": {
            "servicePeriod": {"startDate": parse_utc(start), "endDate": parse_utc(end)}
        }
    }


def make_payment(
    key: str, *steps: dict, created=NOON, of="s1", region="EMEA", **fields
) -> dict:
    defaults = {
        "id": key,
        "userId": "u1",
        "created": parse_utc(created),
        "source": {"reference": of},
        "provider": "PAYMENT_PROVIDER_ALDER",
        "paymentMethodId": "m1",
        "amountDetails": make_amount(999, 173, currency="EUR"),
        "stateTransitions": list(steps),
    }
    return make_message(key, "transaction", defaults | fields, region)


def step(occurred: str | None = NOON, **states: dict) -> dict:
    return {"occurred": parse_utc(occurred), **states}


def pending(occurred=NOON, reference="p") -> dict:
    return step(occurred, pending={"providerPaymentReference": reference})


def paid(occurred=NOON, reference="p") -> dict:
    return step(occurred, successful={"providerPaymentReference": reference})


def retried(occurred=NOON, reason="no_funds") -> dict:
    return step(occurred, retrying={"reason": reason})


def make_refund(
    amount_details: dict | None = None, occurred=NOON, event_id: str | None = "rf"
) -> dict:
    details = {
        "providerRefundReference": "r",
        "refundReference": event_id,
        "amountDetails": amount_details,
    }
    return step(occurred, refunded=details)


def make_attempt(
    updated_at: str | None, key="t1", user_id="u1", period_start="2024-08-01", **reasons
) -> dict:
    """Build an attempt log row. Keyword arguments such as ``failedTerminally`` set the failure reasons."""
    transaction = {
        "id": key,
        "invoiceId": "i1",
        "created": parse_utc(updated_at),
        "items": [make_service_period(period_start)],
        "currentState": {},
        "stateTransitions": [],
    }
    failures = {
        failure_type: {"state": {"reason": reason}}
        for failure_type, reason in reasons.items()
    }
    unpacked = {"transaction": transaction, **failures}
    return {
        "user_id": user_id,
        "updated_at": parse_utc(updated_at),
        "unpacked_value": unpacked,
    }


def _to_arrow_table(schema: StructType, rows: Sequence) -> pyarrow.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pyarrow.Table.from_pylist(records, to_arrow_schema(schema))


def _sort_key(value):
    return repr(value) if isinstance(value, list | dict | None) else value
