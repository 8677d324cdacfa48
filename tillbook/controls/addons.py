"""Controls for add-ons and their base subscriptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.sql_text import alias_expressions
from tillbook.functions.text import isin_optional
from tillbook.models.status import STATUS_COLUMNS, filter_by_scope
from tillbook.models.terms import IS_ADD_ON, IS_DIRECT, IS_LIVE, IS_MAIN, REVERSAL_TYPES
from tillbook.operators.joins import semi_join, allow_skew_split


def live_addons(status: DataFrame) -> DataFrame:
    """Return live, directly billed add-ons with their plan and latest charge."""
    return status.filter(f"{IS_LIVE} AND {IS_DIRECT} AND {IS_ADD_ON}").selectExpr(
        *STATUS_COLUMNS
    )


def addons_without_base(
    subscriptions: DataFrame, provider_types: Sequence[str] | None = None
) -> DataFrame:
    """Return live add-ons that have no base subscription ID and so would never be terminated."""
    orphaned_addons = filter_by_scope(subscriptions, "active").filter(
        f"{IS_ADD_ON} AND base_subscription_id IS NULL"
    )
    return orphaned_addons.filter(isin_optional("provider_type", provider_types))


def addons_on_terminated_base(subscriptions: DataFrame) -> DataFrame:
    """Return add-ons that are still live and billed after their base subscription was terminated."""
    shared_columns = ("provider_type", "product_type", "status")
    addon_columns = {f"add_on_{column}": column for column in shared_columns}
    base_columns = {
        f"base_{column}": column for column in (*shared_columns, "termination_code")
    }

    addons = subscriptions.filter(f"{IS_LIVE} AND {IS_ADD_ON}").selectExpr(
        "global_subscription_id AS add_on_sub_id",
        "base_subscription_id AS base_sub_id",
        "region",
        "user_id",
        *alias_expressions(**addon_columns),
    )
    terminated_bases = subscriptions.filter(
        f"status = 'TERMINATED' AND {IS_MAIN}"
    ).selectExpr(
        "global_subscription_id AS base_sub_id", *alias_expressions(**base_columns)
    )
    return addons.join(allow_skew_split(terminated_bases), "base_sub_id").selectExpr(
        "add_on_sub_id",
        "region",
        *addon_columns,
        *base_columns,
        "base_sub_id",
        "user_id",
    )


def partner_addon_partial_refunds(
    ledger: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return ledger lines for partial refunds of add-ons with a live, partner-sold base subscription.

    Each line is evaluated independently, so two half refunds are both returned.
    """
    partner_bases = subscriptions.filter(
        f"{IS_LIVE} AND {IS_MAIN} AND provider_type = 'Partner'"
    )
    partial_refunds = ledger.filter(isin_optional("event_type", REVERSAL_TYPES)).filter(
        f"{IS_ADD_ON} AND -billed_amount < plan_price"
    )
    base_ids = partner_bases.select("global_subscription_id")
    return semi_join(partial_refunds, base_ids, "base_subscription_id").selectExpr(
        *ledger.columns
    )
