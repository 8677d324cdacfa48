"""Flatten raw subscriptions and enrich them with their plan, user and sales channel."""

from pyspark.sql import DataFrame

from tillbook.functions.sql_text import (
    any_not_null_sql,
    case_when_sql,
    coalesce_sql,
    literal,
    alias_expressions,
    strip_enum_prefix_sql,
)
from tillbook.functions.text import names
from tillbook.models.catalog import MARKET_PREFIX, deduplicate_plans
from tillbook.models.schemas import SUBSCRIPTIONS
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import project, snake_case_fields
from tillbook.sources.regional import flatten_entity
from tillbook.sources.schemas import SUBSCRIPTION

# Sales channels in order of precedence, each mapped to the column that identifies it when non-null.
CHANNELS = {
    "Direct": "direct_payment_provider",
    "IAP": "iap_provider",
    "Partner": "partner_partner_id",
}

# Enum value prefixes in the raw records, by column.
ENUM_PREFIXES = {
    "status": "STATUS_",
    "plan_market": MARKET_PREFIX,
    "product_type": "PRODUCT_TYPE_",
    "tier_type": "TIER_TYPE_",
    "price_plan_type": "TYPE_",
    "payment_period": "PERIOD_",
}

FLAT_SUBSCRIPTION_COLUMNS = names("""
    global_subscription_id region realm base_subscription_id user_id status start_date price_plan_id
    next_renewal_date end_date cancellation_date termination_date termination_reason
    termination_code started_with_free_trial next_retry_date origin previous_subscription_global_id
    payment_method_id in_free_trial subscribed_in_site purchase_territory
    direct_verified_home_territory_expiration_date direct_verified_home_territory_code
    direct_subscription_installment_remaining_instalments
    direct_subscription_installment_renewal_cycle_start_date direct_campaign_id direct_campaign_code
    direct_minimum_term_end_date direct_affiliate direct_payment_provider direct_subscription_type
    direct_termination_allowed direct_affiliate_start_date direct_price_plan_change_date
    direct_payment_method_id iap_verified_home_territory_expiration_date
    iap_verified_home_territory_code iap_campaign_id iap_campaign_code
    iap_original_provider_payment_reference iap_provider_user_id iap_provider
    iap_iap_subscription_id iap_pause_date iap_pause_code iap_pause_reason
    partner_external_subscription_id partner_external_user_id partner_partner_id partner_sku
""")


def flatten_subscription_messages(raw_subscriptions: DataFrame) -> DataFrame:
    """Flatten each message into one row, keeping raw values and naming columns by field path.

    ``has_direct_details`` is true if the ``direct`` struct is present, even if its fields are all null.
    """
    fields = alias_expressions(
        region="source_region",
        has_direct_details="direct IS NOT NULL",
        **snake_case_fields(SUBSCRIPTION),
    )
    envelope_columns = ("source_region", "tenant")
    return flatten_entity(
        raw_subscriptions, "subscription", *envelope_columns, key="globalSubscriptionId"
    ).selectExpr("tenant", *fields)


def subscription_records(raw_subscriptions: DataFrame) -> DataFrame:
    """Deduplicate :func:`flatten_subscription_messages` by subscription ID. This blocks filter pushdown."""
    return flatten_subscription_messages(raw_subscriptions).dropDuplicates(
        ["global_subscription_id"]
    )


def subscriptions(
    records: DataFrame, catalog: DataFrame, users: DataFrame
) -> DataFrame:
    """Enrich subscription records with their plan, user and sales channel.

    Subscriptions with no matching plan or user are kept. ``price_plan_id`` comes from the catalog,
    so it is null for an unknown plan. Enum prefixes are stripped.
    """
    plans = deduplicate_plans(catalog).drop("realm")
    df = records.withColumnRenamed("price_plan_id", "subscribed_plan_id")
    # Join users first to keep the plan columns out of the shuffle that this join may need.
    df = lookup(df, users.drop("region", "tenant"), "user_id")
    df = lookup(df, plans, "subscribed_plan_id", "price_plan_id")

    def coalesce_retail_field(field: str) -> str:
        return coalesce_sql(f"direct_{field}", f"iap_{field}")

    instalment_prefix = "direct_subscription_installment"
    return project(
        df,
        SUBSCRIPTIONS.names,
        **{
            column: strip_enum_prefix_sql(column, prefix)
            for column, prefix in ENUM_PREFIXES.items()
        },
        provider_type=case_when_sql(
            (any_not_null_sql([column]), literal(channel))
            for channel, column in CHANNELS.items()
        ),
        provider_name=coalesce_sql("provider", literal("WEB")),
        campaign_id=coalesce_retail_field("campaign_id"),
        campaign_code=coalesce_retail_field("campaign_code"),
        home_territory_code=coalesce_retail_field("verified_home_territory_code"),
        home_territory_expiration_date=coalesce_retail_field(
            "verified_home_territory_expiration_date"
        ),
        minimum_term_end_date="direct_minimun_term_end_date",
        instalment_type=strip_enum_prefix_sql(
            f"{instalment_prefix}_instalment_type", "TYPE_"
        ),
        remaining_instalments=f"{instalment_prefix}_remaining_instalments",
        renewal_cycle_start_date=f"{instalment_prefix}_renewal_cycle_start_date",
    )
