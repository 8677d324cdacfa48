"""The global catalog: price plans joined to their products and campaigns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.sql_text import case_when_sql, literal, alias_expressions
from tillbook.functions.text import names
from tillbook.models.schemas import PLANS
from tillbook.operators.reshape import flatten_nested, snake_case_fields
from tillbook.sources.regional import flatten_entity
from tillbook.sources.schemas import PRICE_PLAN, PRODUCT

MARKET_PREFIX = "TG_MARKET_"

# Markets that launched later than the rest of their region.
WAVE_MARKETS = {"WAVE 2": ("BELGIUM", "FRANCE", "NETHERLANDS", "POLAND")}

# Markets by sales region. Unlisted markets default to EMEA.
REGION_MARKETS = {
    "AMER": ("UNITED_STATES",),
    "LATAM": names("""
        ANGUILLA ANTIGUA_AND_BARBUDA ARGENTINA ARUBA BAHAMAS BARBADOS BELIZE BOLIVIA BRAZIL
        BRITISH_VIRGIN_ISLANDS CAYMAN_ISLANDS CHILE COLOMBIA COSTA_RICA CURACAO DOMINICA
        DOMINICAN_REPUBLIC ECUADOR EL_SALVADOR GRENADA GUATEMALA GUYANA HAITI HONDURAS JAMAICA
        MEXICO MONTSERRAT NICARAGUA PANAMA PARAGUAY PERU ST_KITTS_AND_NEVIS ST_LUCIA
        ST_VINCENT_AND_GRENADINES SURINAME TRINIDAD_AND_TOBAGO TURKS_AND_CAICOS URUGUAY VENEZUELA
    """),
}
DEFAULT_REGION = "EMEA"

CAMPAIGN_COLUMNS = tuple(name for name in PLANS.names if name.startswith("campaign_"))

REGIONAL_CATALOG_COLUMNS = names("""
    price_plan_id campaign_name realm plan_region plan_market launch_wave add_on_id main_product_id
    bundling_member_id contract_id bundle fulfiller_partner_id fulfiller_partner_sku product_type
    business_type business_platform business_brand revenue_type business_case product_name
    tier_type provider internal_name price_plan_type retention_offer payment_period
    plan_instalments period_frequency price currency_decimal_points plan_price plan_currency
    capabilities_provided
""")

MarketGroups = Mapping[str, Sequence[str]]


def price_plans(raw_price_plans: DataFrame) -> DataFrame:
    """Return price plans with catalog column names and unchanged values."""
    fields = snake_case_fields(
        PRICE_PLAN,
        price_plan_id="id",
        plan_market="marketId",
        price_plan_type="type",
        payment_period="period",
        period_frequency="numberOfPeriodsBetweenPayments",
        plan_instalments="numberOfInstalments",
        plan_currency="currency",
    )
    return flatten_entity(raw_price_plans, "pricePlan", key="id").selectExpr(
        *alias_expressions(**fields)
    )


def products(raw_products: DataFrame) -> DataFrame:
    """Return products with catalog column names."""
    fields = snake_case_fields(PRODUCT, product_id="id", product_name="name")
    return flatten_entity(raw_products, "product").selectExpr(
        *alias_expressions(**fields)
    )


def campaigns(raw_campaigns: DataFrame) -> DataFrame:
    """Return campaigns with catalog column names, including each campaign's price plan id."""
    return flatten_entity(raw_campaigns, "campaign", "message_key").selectExpr(
        *alias_expressions(
            price_plan_id="pricePlanId",
            campaign_key="message_key",
            campaign_name="name",
            campaign_type="type",
            campaign_open_for_all="openForAll",
            campaign_allow_multiple_uses="allowMultipleUses",
            campaign_code="campaignCodeSummary.code",
            campaign_total_redemptions_max="campaignCodeSummary.totalRedemptionsMax",
            campaign_total_redemptions_left="campaignCodeSummary.totalRedemptionsLeft",
            campaign_number_of_vouchers="campaignCodeSummary.numberOfVouchers",
        )
    )


def plan_catalog(
    raw_price_plans: DataFrame,
    raw_products: DataFrame,
    raw_campaigns: DataFrame,
    wave_markets: MarketGroups = WAVE_MARKETS,
) -> DataFrame:
    """Return one row per plan and campaign, with the product, launch wave and price in major units.

    A plan without campaigns has one row. A null price or number of decimal places defaults to 0.
    """
    plans = (
        price_plans(raw_price_plans)
        .fillna(0, ["price", "currency_decimal_points"])
        .selectExpr(
            "*",
            "price / pow(10, currency_decimal_points) AS plan_price",
            f"{_market_group(wave_markets)} AS launch_wave",
        )
    )
    return (
        plans.join(products(raw_products), "product_id", "left")
        .join(campaigns(raw_campaigns), "price_plan_id", "left")
        .selectExpr(*PLANS.names)
    )


def deduplicate_plans(catalog: DataFrame) -> DataFrame:
    """Return one row per plan, with the name and type of its first campaign ordered by name, then type.

    Tables with monetary amounts must join to this result. Joining to the full catalog would
    count a payment once for every campaign of its plan.
    """
    nulls_last_key = "struct(isnull(campaign_name), campaign_name, isnull(campaign_type), campaign_type)"
    first_campaign = {
        column: f"min_by({column}, {nulls_last_key}) OVER (PARTITION BY price_plan_id)"
        for column in ("campaign_name", "campaign_type")
    }
    plans = catalog.selectExpr(
        f"* EXCEPT ({', '.join(CAMPAIGN_COLUMNS)})",
        *alias_expressions(**first_campaign),
    )
    return plans.dropDuplicates(["price_plan_id"])


def plan_catalog_regional(
    catalog: DataFrame, region_markets: MarketGroups = REGION_MARKETS
) -> DataFrame:
    """Return the narrower legacy catalog, with the sales region, the first related product of each
    kind, and only the name of each campaign."""
    derived_columns = alias_expressions(
        plan_region=_market_group(region_markets, literal(DEFAULT_REGION)),
        add_on_id="get(add_on_ids, 0)",
        main_product_id="get(main_product_ids, 0)",
        bundling_member_id="get(bundling_member_ids, 0)",
    )
    return (
        catalog.selectExpr("*", *derived_columns)
        .selectExpr(*REGIONAL_CATALOG_COLUMNS)
        .distinct()
    )


def plan_catalog_flat(
    raw_price_plans: DataFrame, raw_products: DataFrame, raw_campaigns: DataFrame
) -> DataFrame:
    """Build the catalog from fully flattened inputs. Product arrays are exploded, and columns are
    named after their path in the message."""

    def flatten_messages(messages: DataFrame, entity: str) -> DataFrame:
        return flatten_nested(
            messages.filter(f"record.{entity} IS NOT NULL").select("record")
        )

    product_join_condition = F.expr("record_pricePlan_productId = record_product_id")
    campaign_join_condition = F.expr(
        "record_pricePlan_id = record_campaign_pricePlanId"
    )
    return (
        flatten_messages(raw_price_plans, "pricePlan")
        .join(flatten_messages(raw_products, "product"), product_join_condition, "left")
        .join(
            flatten_messages(raw_campaigns, "campaign"), campaign_join_condition, "left"
        )
    )


def catalog_tiers(raw_products: DataFrame) -> DataFrame:
    """Return the distinct product tier types, including those of products without a price plan."""
    return products(raw_products).select("tier_type").distinct()


def _market_group(groups: MarketGroups, otherwise: str = "CAST(NULL AS STRING)") -> str:
    def in_markets_sql(markets: Sequence[str]) -> str:
        return f"plan_market IN ({', '.join(literal(MARKET_PREFIX + name) for name in markets)})"

    branches = [
        (in_markets_sql(markets), literal(group))
        for group, markets in groups.items()
        if markets
    ]
    return case_when_sql(branches, otherwise)
