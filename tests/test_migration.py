"""Test migration reconciliation with one account per failure mode."""

import pytest

from tests.records import (
    parse_utc,
    make_books,
    make_message,
    plan,
    make_subscription,
    make_user,
    values,
)
from tillbook.migration import queries


def make_migration_messages(
    account_id: str, target: str | None, *import_statuses: str
) -> list[dict]:
    legacy_id = f"LEGACYWEB_{account_id}"
    subscription = {"id": legacy_id, "userId": account_id, "status": None}
    feeds = [
        (
            "legacyExport",
            {"legacyUserAccountId": account_id, "subscription": [subscription]},
        )
    ]
    if target:
        feeds += [
            (
                "userMapping",
                {"legacyUserId": account_id, "userId": target, "ignored": False},
            ),
            (
                "subscriptionMapping",
                {"subscriptionIds": [{"legacyId": legacy_id, "targetId": target}]},
            ),
        ]
    import_state = {"entityType": "ENTITY_TYPE_COMMERCE", "legacyEntityId": account_id}
    feeds += [
        ("importState", import_state | {"status": status}) for status in import_statuses
    ]
    return [make_message(account_id, feed, fields) for feed, fields in feeds] * 2


@pytest.fixture
def books(spark, tmp_path):
    return make_books(
        spark,
        tmp_path,
        migration_records=[
            *make_migration_messages("fine", "1", "OK"),
            *make_migration_messages("unmapped", None),
            *make_migration_messages("deleted", "2", "OK"),
            *make_migration_messages("never imported", "3"),
            *make_migration_messages("failed", "4", "FAILED", "REJECTED"),
        ],
        raw_users=[
            make_user("1", registeredTimestamp=parse_utc("2024-05-01 23:00")),
            make_message("2", None),
            make_user("3"),
            make_user("4"),
        ],
        raw_subscriptions=[
            make_subscription(key, subscribedInSite="OLD_PORTAL")
            for key in ("1", "4", "from nowhere")
        ],
    )


def test_funnel_buckets_sum_to_exported_total(spark, books):
    assert values(queries.migration_funnel(spark, books)) == [
        ("EXPORTED", 5, 5, 0, 5),
        ("FAILED_OTHER", 2, 2, 0, 2),
        ("FAILED_USER", 2, 2, 0, 2),
        ("MIGRATED", 1, 1, 0, 1),
    ]


def test_funnel_returns_zero_counts_for_empty_feeds(spark, tmp_path):
    funnel_df = queries.migration_funnel(spark, make_books(spark, tmp_path))
    assert [row[1:] for row in values(funnel_df)] == [(0, 0, 0, 0)] * 4


def test_migration_exceptions_report_each_failure_cause(spark, books):
    exceptions_df = queries.migration_exceptions(spark, books)
    assert values(exceptions_df, "cause", "subscription_id", "reached_target") == [
        ("IMPORT_FAILED", "LEGACYWEB_failed", True),
        ("NEVER_IMPORTED", "LEGACYWEB_never imported", False),
        ("UNTRACED_TARGET", "from nowhere", True),
        ("USER_TOMBSTONED", "LEGACYWEB_deleted", False),
        ("USER_UNMAPPED", "LEGACYWEB_unmapped", False),
    ]


def test_null_registration_day_count_excludes_unmatched_mappings(spark, books):
    counts_df = queries.migrated_users_by_day(spark, books)
    assert values(counts_df, "string(registered_day)", "user_count") == [
        (None, 2),
        ("2024-05-01", 1),
    ]


def test_realm_and_provider_filters_apply_to_every_plan_name(spark, tmp_path):
    plans = [
        plan(1, realm="Harbor", provider="web"),
        plan(2, realm="MAIN", provider="WEB", internalName="LegHB.monthly"),
        plan(3, realm="main", provider="WEB", internalName="leghb-monthly"),
        plan(4, realm="main", provider="STORE", internalName="Harbor Classic"),
        plan(5, realm="other", provider="WEB", internalName="Harbor Classic"),
    ]
    result_df = queries.migration_plans(
        spark, make_books(spark, tmp_path, raw_price_plans=plans)
    )
    assert values(result_df, "price_plan_id", "side") == [(1, "SOURCE"), (2, "TARGET")]
