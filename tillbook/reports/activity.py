"""Look up subscriptions and payments by product, account or reference."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.sql_text import literal
from tillbook.functions.text import contains_ignore_case, names, isin_optional
from tillbook.functions.times import Cutoff, on_or_after
from tillbook.models.events import EVENT_KEY
from tillbook.operators.joins import semi_join, lookup, flag_matches, allow_skew_split
from tillbook.operators.reshape import at_day_grain, project, union_all
from tillbook.reports.transactions import DETAIL_COLUMNS, filter_lines

ACTIVITY_COLUMNS = names("""
    row_kind row_id transition_index region user_id global_subscription_id price_plan_id plan_market
    product_name row_state row_time row_amount
""")

ACCOUNT_COLUMNS = ("email", "test_user")


def activity(subscriptions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Union subscriptions and ledger lines, with ``row_kind`` identifying the record type."""
    subscriptions_df = project(
        subscriptions,
        ACTIVITY_COLUMNS,
        row_kind=literal("SUBSCRIPTION"),
        row_id="global_subscription_id",
        transition_index="CAST(NULL AS INT)",
        row_state="status",
        row_time="start_date",
        row_amount="plan_price",
    )
    payments_df = project(
        ledger,
        ACTIVITY_COLUMNS,
        row_kind=literal("PAYMENT"),
        row_id="transaction_id",
        row_state="event_type",
        row_time="occurred",
        row_amount="billed_amount",
    )
    return subscriptions_df.unionByName(payments_df)


def product_family_rows(
    df: DataFrame, regional_catalog: DataFrame, name: str, region: str | None = None
) -> DataFrame:
    """Filter to rows on plans whose product name contains ``name``, optionally in one sales region."""
    in_family = contains_ignore_case("product_name", name)
    plans_df = regional_catalog.filter(in_family)
    if region:
        plans_df = plans_df.filter(isin_optional("plan_region", [region]))
    # Also filter the input by product name so that subscriptions are pruned before the join to payments.
    plan_ids_df = allow_skew_split(plans_df.select("price_plan_id").distinct())
    return (
        df.filter(in_family).join(plan_ids_df, "price_plan_id").selectExpr(*df.columns)
    )


def product_customers(
    df: DataFrame,
    users: DataFrame,
    name: str,
    since: Cutoff,
    cutoff_column: str = "row_time",
) -> DataFrame:
    """Return a product's rows since launch, enriched with the email and test flag of each row's user."""
    return _with_accounts(
        df.filter(
            contains_ignore_case("product_name", name)
            & on_or_after(cutoff_column, since)
        ),
        users,
    )


class AccountSelection(NamedTuple):
    """A set of user accounts and the filters to apply to their activity."""

    accounts: DataFrame
    product: str | None = None
    """Substring that the product name must contain."""
    event_types: Sequence[str] | None = None
    """Payment event types to include. Subscription rows are not affected."""

    def wants(self) -> Column:
        condition = isin_optional("row_kind", ["SUBSCRIPTION"]) | isin_optional(
            "row_state", self.event_types
        )
        return (
            condition & contains_ignore_case("product_name", self.product)
            if self.product
            else condition
        )


def account_activity(
    df: DataFrame, selections: Mapping[str, AccountSelection]
) -> DataFrame:
    """Return the :func:`activity` rows for each named account selection in a single pass."""
    accounts_df = union_all(
        selection.accounts.selectExpr(
            "user_id", *ACCOUNT_COLUMNS, f"{literal(name)} AS selection"
        )
        for name, selection in selections.items()
    )
    condition = F.lit(False)
    for name, selection in selections.items():
        condition |= isin_optional("selection", [name]) & selection.wants()
    return (
        df.join(allow_skew_split(accounts_df), "user_id")
        .filter(condition)
        .selectExpr("selection", *ACTIVITY_COLUMNS, *ACCOUNT_COLUMNS)
    )


def lookup_transactions(
    ledger: DataFrame,
    keys: DataFrame,
    join_key: str,
    since: Cutoff | None = None,
    cutoff_column: str = "created",
    event_types: Sequence[str] | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Semi-join either ledger to a key list of any size on ``join_key``. Duplicate keys do not duplicate rows.

    If ``users`` is given, add the email and test flag of each line's payer, or null if the payer is unknown.
    """
    matched_df = semi_join(
        filter_lines(ledger, since, cutoff_column, event_types), keys, join_key
    ).selectExpr(*ledger.columns)
    return matched_df if users is None else _with_accounts(matched_df, users)


def match_lines_to_lists(
    ledger: DataFrame, key_lists: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Return one detail row per ledger line and matching list, tagged with ``list_name``, in a single pass.

    ``key_lists`` maps each list name to its keys and the ledger column to join on.
    """
    match_exprs = []
    for index, (name, (keys, join_key)) in enumerate(key_lists.items()):
        ledger = flag_matches(ledger, keys, join_key, f"on_list_{index}")
        match_exprs.append(f"if(on_list_{index}, {literal(name)}, NULL)")
    exploded_df = ledger.selectExpr(
        "*", f"explode(array({', '.join(match_exprs)})) AS list_name"
    )
    return at_day_grain(
        exploded_df.filter("list_name IS NOT NULL"),
        ("list_name", *EVENT_KEY, *DETAIL_COLUMNS),
    )


def _with_accounts(df: DataFrame, users: DataFrame) -> DataFrame:
    df = df.drop(*ACCOUNT_COLUMNS)
    accounts_df = users.select("user_id", *ACCOUNT_COLUMNS)
    return lookup(allow_skew_split(df), accounts_df, "user_id").selectExpr(
        *df.columns, *ACCOUNT_COLUMNS
    )
