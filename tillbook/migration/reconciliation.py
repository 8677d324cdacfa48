"""Reconcile subscriptions exported from a legacy billing system with the target system.

The four feeds may contain duplicate and conflicting records. They are first aggregated to one row of
flags per legacy account and per legacy subscription, so joins cannot fan out an exported item.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.sql_text import case_when_sql, literal, alias_expressions
from tillbook.functions.text import isin_optional
from tillbook.operators.joins import anti_join, semi_join, lookup, allow_skew_split
from tillbook.operators.reshape import union_all
from tillbook.sources.regional import flatten_entity

ACCOUNT_FLAGS = (
    "mapped",
    "known",
    "tombstoned",
    "imported",
    "import_ok",
    "import_failed",
)

# SQL predicate for each funnel bucket. "owner" is the account on the export record and "user" is the
# account referenced by the item itself; they are normally the same.
_MIGRATED = "(reached_as_direct AND user_known AND user_import_ok) IS TRUE"
FUNNEL_BUCKETS = {
    "EXPORTED": "true",
    "MIGRATED": _MIGRATED,
    "FAILED_USER": "owner_known IS NOT TRUE",
    "FAILED_OTHER": f"user_known IS TRUE AND NOT {_MIGRATED}",
}

# SQL predicate for each account-level exception cause. An item can match several causes.
EXCEPTION_CAUSES = {
    "USER_UNMAPPED": "mapped IS NOT TRUE",
    "USER_TOMBSTONED": "tombstoned",
    "NEVER_IMPORTED": "mapped AND NOT imported",
    "IMPORT_FAILED": "import_failed",
}
UNTRACED_TARGET = "UNTRACED_TARGET"


@dataclass(frozen=True)
class Migration:
    """Migration feeds and the target system tables to reconcile them against."""

    feeds: DataFrame
    raw_users: DataFrame
    subscription_records: DataFrame
    direct_marker: str
    """The legacy id substring that identifies a directly sold subscription. Only those were migrated."""
    site: str
    """The ``subscribed_in_site`` value of migrated subscriptions in the target system."""

    def items(self) -> DataFrame:
        """Return the exported subscriptions, after deduplicating the export records."""
        return (
            flatten_entity(self.feeds, "legacyExport")
            .distinct()
            .selectExpr("legacyUserAccountId", "explode(subscription) AS item")
            .selectExpr(
                "legacyUserAccountId AS legacy_account_id",
                "item.id AS subscription_id",
                "item.userId AS legacy_user_id",
                "item.status",
            )
        )

    def accounts(self) -> DataFrame:
        """Return the :data:`ACCOUNT_FLAGS` for each legacy account in the mapping or import feeds."""
        target_users = self.raw_users.groupBy("message_key").agg(
            F.expr("bool_or(record.user.userId IS NOT NULL) AS known"),
            F.expr("bool_or(record IS NULL) AS tombstoned"),
        )
        mappings = lookup(
            flatten_entity(self.feeds, "userMapping"),
            target_users,
            "userId",
            "message_key",
        )
        imports = flatten_entity(self.feeds, "importState").filter(
            "entityType = 'ENTITY_TYPE_COMMERCE'"
        )
        flag_dfs = [
            mappings.selectExpr(
                "legacyUserId AS account", "true AS mapped", "known", "tombstoned"
            ),
            imports.selectExpr(
                "legacyEntityId AS account",
                *alias_expressions(
                    imported="true",
                    import_ok="status = 'OK'",
                    import_failed="status <> 'OK'",
                ),
            ),
        ]
        flag_aggs = (
            F.expr(f"bool_or({flag} IS TRUE) AS {flag}") for flag in ACCOUNT_FLAGS
        )
        return union_all(flag_dfs).groupBy("account").agg(*flag_aggs)

    def id_pairs(self) -> DataFrame:
        """Return the legacy-to-target id mappings for directly sold subscriptions."""
        return (
            flatten_entity(self.feeds, "subscriptionMapping")
            .selectExpr("explode(subscriptionIds) AS pair")
            .selectExpr(
                "pair.legacyId AS subscription_id",
                "pair.targetId AS global_subscription_id",
            )
            .filter(F.contains("subscription_id", F.lit(self.direct_marker)))
        )

    def targets(self) -> DataFrame:
        """Return the target subscriptions, flagging direct ones from the legacy site as ``looks_moved``."""
        appears_migrated = F.col("has_direct_details") & isin_optional(
            "subscribed_in_site", [self.site]
        )
        return self.subscription_records.select(
            "global_subscription_id", "status", appears_migrated.alias("looks_moved")
        )

    def arrivals(self) -> DataFrame:
        """Return legacy ids that map to a target subscription, and whether any match appears migrated."""
        return (
            self.id_pairs()
            .join(allow_skew_split(self.targets()), "global_subscription_id")
            .groupBy("subscription_id")
            .agg(F.bool_or("looks_moved").alias("reached_as_direct"))
            .withColumn("reached", F.lit(True))
        )


def migration_funnel(migration: Migration) -> DataFrame:
    """Count the subscriptions that were exported, were migrated, or failed for user or other reasons.

    Always returns four rows. With clean feeds, the last three buckets sum to the first.
    """
    accounts = migration.accounts()
    owners = accounts.selectExpr("account AS legacy_account_id", "known AS owner_known")
    users = accounts.selectExpr(
        "account AS legacy_user_id",
        "known AS user_known",
        "import_ok AS user_import_ok",
    )
    items = lookup(migration.items(), users, "legacy_user_id")
    items = lookup(items, owners, "legacy_account_id")
    items = lookup(items, migration.arrivals(), "subscription_id")

    # Pre-aggregate by user to get distinct user counts for all buckets in a single shuffle.
    user_counts = items.groupBy("legacy_user_id").agg(
        *(
            F.expr(f"count_if(({predicate}) AND {status_filter}) AS {bucket}_{suffix}")
            for bucket, predicate in FUNNEL_BUCKETS.items()
            for suffix, status_filter in (
                ("all", "true"),
                ("ended", "status = 'STATUS_TERMINATED'"),
            )
        )
    )

    def aggregate_bucket(bucket: str) -> Column:
        total, terminated = (
            F.zeroifnull(F.sum(f"{bucket}_{suffix}")) for suffix in ("all", "ended")
        )
        return F.struct(
            F.expr(f"{literal(bucket)} AS bucket"),
            total.alias("total_count"),
            (total - terminated).alias("non_terminated_count"),
            terminated.alias("terminated_count"),
            F.expr(
                f"count_if({bucket}_all > 0 AND legacy_user_id IS NOT NULL) AS legacy_user_count"
            ),
        )

    return user_counts.agg(
        F.array(*map(aggregate_bucket, FUNNEL_BUCKETS)).alias("rows")
    ).select(F.inline("rows"))


def migration_exceptions(migration: Migration) -> DataFrame:
    """Return each subscription's exception causes, and whether it still reached the target system.

    Also includes target subscriptions that appear migrated but match no exported item of a known user.
    """
    items = migration.items()
    accounts = migration.accounts()
    causes_sql = ", ".join(
        case_when_sql([(cond, literal(cause))])
        for cause, cond in EXCEPTION_CAUSES.items()
    )
    account_exceptions = lookup(
        items, accounts, "legacy_account_id", "account"
    ).selectExpr(
        f"explode(array_compact(array({causes_sql}))) AS cause",
        "legacy_account_id",
        "subscription_id",
        "status",
    )
    export_exceptions = lookup(
        account_exceptions, migration.arrivals(), "subscription_id"
    ).selectExpr(*account_exceptions.columns, "reached IS TRUE AS reached_target")

    known_user_items = semi_join(
        items, accounts.filter("known").select("account"), "legacy_user_id"
    )
    matched_target_ids = semi_join(
        migration.id_pairs(),
        known_user_items.select("subscription_id"),
        "subscription_id",
    ).select("global_subscription_id")
    migrated_targets = migration.targets().filter("looks_moved")
    unmatched_targets = anti_join(
        migrated_targets, matched_target_ids, "global_subscription_id"
    ).selectExpr(
        f"{literal(UNTRACED_TARGET)} AS cause",
        "global_subscription_id AS subscription_id",
        "status",
        "true AS reached_target",
    )
    return union_all([export_exceptions.distinct(), unmatched_targets])
