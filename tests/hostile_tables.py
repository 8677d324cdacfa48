"""Generate random adversarial raw tables, far dirtier than production data. All values are synthetic.

Fields may be null at any nesting level, transitions contain arbitrary combinations of states,
timestamps tie and fall on cutoff boundaries, and ids come from small pools so that join keys
overlap heavily. The only invariant is that rows with the same key are exact duplicates.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from pyspark.sql.types import ArrayType, DataType, StructType

from tests.records import parse_utc, write_tables
from tillbook.sources.regional import REGIONS
from tillbook.sources.schemas import BOOLEAN, RAW_SCHEMAS, STRING, TIMESTAMP


def _ids(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(count)]


PAYMENTS = _ids("t", 4000)
SUBSCRIPTIONS = _ids("s", 900)
USERS = _ids("u", 80)
METHODS = _ids("m", 20)
PRODUCTS = _ids("p", 40)
PLANS = range(200)
REFERENCES = ["", *_ids("ref", 6)]
ACCOUNTS = _ids("a", 30)
LEGACY_IDS = [*_ids("LEGACYWEB_", 40), "STORE_1"]
EMAILS = [
    "QA7PROBE.a@example.test",
    " b.qa7probe@example.test",
    "c@example.test",
    "Ç@example.test",
]

TIMESTAMPS = [
    parse_utc(timestamp) + offset
    for timestamp in (
        "2023-12-31 23:30",
        "2024-01-31 10:00",
        "2024-04-01",
        "2024-05-20 23:00",
        "2024-06-11",
        "2024-06-25",
        "2024-07-25 05:00",
        "2024-12-01",
        "2024-12-28",
        "2024-12-31",
        "2025-01-15",
        "2025-02-16",
    )
    for offset in (
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(minutes=59),
        timedelta(hours=1),
    )
]

# Candidate values, keyed by "field" or "parent.field".
VALUE_POOLS = {
    "userId": USERS,
    "user_id": USERS[:3],
    "paymentMethodId": METHODS,
    "pricePlanId": PLANS,
    "productId": PRODUCTS,
    "reference": SUBSCRIPTIONS[:3] * 100 + SUBSCRIPTIONS,
    "baseSubscriptionId": SUBSCRIPTIONS,
    "previousSubscriptionGlobalId": SUBSCRIPTIONS,
    "providerPaymentReference": REFERENCES,
    "providerRefundReference": REFERENCES,
    "refundReference": PAYMENTS,
    "providerChargebackReference": PAYMENTS,
    "transaction.userId": USERS[:2] * 60 + USERS,
    "source.type": ["SUBSCRIPTION"],
    "transaction.provider": [
        "PAYMENT_PROVIDER_ALDER",
        "PAYMENT_PROVIDER_PAYMENT_PROVIDER_ELM",
    ],
    "transaction.type": ["PAYMENT_TRANSACTION_TYPE_AUTOMATED", "INTERACTIVE"],
    "minorAmount": [0, 5, 999],
    "minorAmountInclTax": [-15, 0, 995, 999, 1000, 1005, 10**11],
    "taxMinorAmount": [0, 5, 173],
    "taxRateMinorUnits": [0, 825, 2100],
    "price": [0, 999, 1005, 2500],
    "currencyCode": ["EUR", "eur", "USD", "clp", "PYG"],
    "currencyDecimalPoints": [0, 2, 2, 3],
    "subscription.status": [
        f"STATUS_{s}" for s in ("ACTIVE", "ACTIVE", "CANCELED", "TERMINATED")
    ],
    "subscribedInSite": ["OLD_PORTAL", "NEW_PORTAL"],
    "realm": ["main", "main", "MAIN", "Harbor"],
    "email": EMAILS,
    "fundingSource": ["ideal_recurring", "IDEAL_RECURRING", " credit"],
    "cardExpiry": [-1, 0, 1_735_689_599, 1_735_689_600],
    "marketId": [
        f"TG_MARKET_{m}" for m in ("BELGIUM", "COSTA_RICA", "UNITED_STATES", "belgium")
    ],
    "period": [
        f"PERIOD_{p}" for p in ("DAY", "WEEK", "MONTH", "MONTH", "YEAR", "LIFETIME")
    ],
    "pricePlan.type": ["TYPE_INSTALMENTS", "TYPE_RECURRING"],
    "pricePlan.provider": ["WEB", "web", "PARTNER"],
    "internalName": ["LEGHB.monthly", "leghb-monthly", "Harbor Classic"],
    "product.name": ["Arena Trio", "ARENA", "trio (Legacy)"],
    "productType": ["PRODUCT_TYPE_MAIN", "PRODUCT_TYPE_ADD_ON"],
    "legacyUserAccountId": ACCOUNTS,
    "legacyEntityId": ACCOUNTS,
    "legacyUserId": ACCOUNTS,
    "legacyId": LEGACY_IDS,
    "targetId": SUBSCRIPTIONS,
    "entityType": ["ENTITY_TYPE_COMMERCE", "ENTITY_TYPE_PROFILE"],
    "importState.status": ["OK", "OK", "FAILED"],
}
EXPORT_VALUE_POOLS = {"subscription.id": LEGACY_IDS, "subscription.userId": ACCOUNTS}

# Probability that a field is non-null, keyed by its own name or its parent's.
NON_NULL_RATES = {
    "occurred": 0.9,
    "successful": 0.35,
    "retrying": 0.15,
    "pending": 0.15,
    "refunded": 0.3,
    "transaction": 0.97,
    "direct": 0.55,
    "iap": 0.2,
    "partner": 0.9,
    "record": 0.97,
    "pricePlan": 1,
    "product": 1,
    "legacyExport": 0.3,
    "importState": 0.3,
    "userMapping": 0.2,
    "subscriptionMapping": 0.3,
}
CHILD_NON_NULL_RATES = {
    "stateTransitions": 0.06,
    "currentState": 0.2,
    "unpacked_value": 0.4,
}


class _RowGenerator(random.Random):
    def value(
        self, data_type: DataType, name: str = "", parent: str = "", pools=VALUE_POOLS
    ):
        if name and self.random() > NON_NULL_RATES.get(
            name, CHILD_NON_NULL_RATES.get(parent, 0.9)
        ):
            return None
        if isinstance(data_type, StructType):
            return {
                field.name: self.value(field.dataType, field.name, name, pools)
                for field in data_type
            }
        if isinstance(data_type, ArrayType):
            length = self.choice([0, 1, 1, 1, 2, 3])
            return [
                self.value(data_type.elementType, name, parent, pools)
                for _ in range(length)
            ]
        default_pools = {
            STRING: ["", "a", "B", "é"],
            TIMESTAMP: TIMESTAMPS,
            BOOLEAN: [True, False, None],
        }
        pool = (
            pools.get(f"{parent}.{name}")
            or pools.get(name)
            or default_pools.get(data_type, [0, 1, 2, 3])
        )
        return self.choice(pool)

    def messages(
        self, table: str, keys, id_field: str | None, pools=VALUE_POOLS
    ) -> list[dict]:
        rows = []
        for offset, key in enumerate(keys):
            row = self.value(RAW_SCHEMAS[table], pools=pools)
            row.update(
                message_key=str(key),
                broker_offset=offset,
                broker_time=self.choice(TIMESTAMPS),
                source_region=self.choice(REGIONS),
            )
            for entity in (row["record"] or {}).values():
                if entity and id_field:
                    entity[id_field] = key if self.random() < 0.97 else None
            rows.append(row)
        return rows

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def report(self, file_index: int) -> dict:
        column_pools = {
            "Report Date": ["2024-03-01", "2024-02-30", ""],
            "Units": ["1", "-1", "many", ""],
            "Store Subscription ID": ["a", "B", " a", "x", '""'],
            "Customer Price": ["1.5", "1.50"],
            '"Product,Title"': ['"a ""b"", c"'],
            "Promo-Code": ["", "é"],
        }
        header = self.sample(list(column_pools), self.randint(3, len(column_pools)))
        rows = [
            [self.choice(column_pools[name]) for name in header]
            for _ in range(self.randint(0, 9))
        ]
        text = self.choice(["\n", "\r\n"]).join(map(",".join, [header, *rows, []]))
        name = self.choice(
            ["sales_{}.csv"] * 4 + ["Sales_{}.csv", "sales_{}.csv.tmp", "sales{}.csv"]
        )
        return {
            "file_name": name.format(file_index),
            "landed_at": self.choice(TIMESTAMPS),
            "csv_text": text,
        }

    def fx_response(self) -> dict:
        currencies = self.sample(["EUR", "USD", "CLP", "eur"], self.randint(0, 4))
        rates = {
            currency: self.choice([0.5, 1, 0.25, 0, -2, None, "2"])
            for currency in currencies
        }
        rate_date = self.choice(
            [
                *(str(timestamp.date()) for timestamp in TIMESTAMPS),
                "2024-02-30",
                "2024-6-1",
            ]
        )
        payload = {
            "base": self.choice(["USD", "USD", "EUR", None]),
            "date": rate_date,
            "rates": rates,
        }
        body = json.dumps(
            payload | self.choice([{}, {}, {}, {"rates": [1]}, {"more": {"a": 1}}])
        )
        return {
            "fetched_at": self.choice(TIMESTAMPS[:3]),
            "status_code": self.choice([200, 200, 200, 500]),
            "body": self.choice([body] * 6 + [body[:-1], body + "}", None, "[]"]),
        }


def write_adversarial_tables(output_dir: Path, seed: int) -> Path:
    return write_tables(output_dir, **generate_adversarial_rows(seed))


def generate_adversarial_rows(seed: int) -> dict[str, list[dict]]:
    gen = _RowGenerator(seed)
    lookup_pools = {
        "refund_references": REFERENCES,
        "audit_references": REFERENCES,
        "audit_users": USERS,
        "test_emails": EMAILS,
    }
    tables_to_redeliver = {
        "raw_transactions": gen.messages("raw_transactions", PAYMENTS, "id"),
        "raw_subscriptions": gen.messages(
            "raw_subscriptions", SUBSCRIPTIONS, "globalSubscriptionId"
        ),
        "raw_users": gen.messages("raw_users", USERS[:-2], "userId"),
        "raw_payment_methods": gen.messages(
            "raw_payment_methods", METHODS[:-2] * 3, "id"
        ),
        "payment_attempts": [
            gen.value(RAW_SCHEMAS["payment_attempts"]) for _ in range(400)
        ],
        "migration_records": gen.messages(
            "migration_records", range(200), None, VALUE_POOLS | EXPORT_VALUE_POOLS
        ),
        "fx_payloads": [gen.fx_response() for _ in range(80)],
        "lookup_keys": [
            {"list_name": name, "key_value": gen.choice([*pool, None])}
            for name, pool in lookup_pools.items()
            for _ in range(7)
        ],
    }
    return {
        table: gen.redelivered(rows) for table, rows in tables_to_redeliver.items()
    } | {
        "raw_price_plans": gen.messages("raw_price_plans", PLANS[:-2], "id"),
        "raw_products": gen.messages("raw_products", PRODUCTS[:-1], "id"),
        "raw_campaigns": gen.messages("raw_campaigns", range(400), None),
        "store_report_files": [gen.report(file_index) for file_index in range(30)],
        "raw_catchup_transactions": gen.redelivered(
            gen.messages("raw_catchup_transactions", PAYMENTS[:1000], "id")
        ),
    }
