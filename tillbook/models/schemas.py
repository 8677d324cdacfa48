"""Schemas of the five stored finance tables.

The subscription and ledger schemas start with the core columns returned by queries, followed by
additional columns that appear only in the stored tables.
"""

from pyspark.sql.types import ArrayType

from tillbook.sources.schemas import (
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    struct,
)

# Product accounting dimensions, propagated from the plan to every subscription and ledger line.
ACCOUNTING = struct(
    business_type=STRING,
    business_platform=STRING,
    business_brand=STRING,
    revenue_type=STRING,
    business_case=STRING,
)

PLANS = struct(
    struct(
        price_plan_id=LONG,
        campaign_key=STRING,
        realm=STRING,
        plan_market=STRING,
        launch_wave=STRING,
        add_on_ids=ArrayType(STRING),
        main_product_ids=ArrayType(STRING),
        bundling_member_ids=ArrayType(STRING),
        contract_id=STRING,
        bundle=BOOLEAN,
        fulfiller_partner_id=STRING,
        fulfiller_partner_sku=STRING,
        product_type=STRING,
    ),
    ACCOUNTING,
    product_name=STRING,
    tier_type=STRING,
    provider=STRING,
    campaign_name=STRING,
    campaign_type=STRING,
    campaign_open_for_all=BOOLEAN,
    campaign_allow_multiple_uses=BOOLEAN,
    campaign_code=STRING,
    campaign_total_redemptions_max=INT,
    campaign_total_redemptions_left=INT,
    campaign_number_of_vouchers=INT,
    internal_name=STRING,
    price_plan_type=STRING,
    retention_offer=BOOLEAN,
    payment_period=STRING,
    plan_instalments=INT,
    period_frequency=INT,
    price=LONG,
    currency_decimal_points=INT,
    plan_price=DOUBLE,
    plan_currency=STRING,
    capabilities_provided=ArrayType(STRING),
)

USERS = struct(
    user_id=STRING,
    region=STRING,
    tenant=STRING,
    email=STRING,
    anonymous=BOOLEAN,
    test_user=BOOLEAN,
    registered_timestamp=TIMESTAMP,
    last_login_timestamp=TIMESTAMP,
)

PAYMENT_METHODS = struct(
    payment_method_id=STRING,
    tenant=STRING,
    realm=STRING,
    user_id=STRING,
    payment_provider=STRING,
    payment_method_type=STRING,
    country_code=STRING,
    provider_agreement_reference=STRING,
    card_provider=STRING,
    card_payment_method=STRING,
    card_issuing_bank=STRING,
    funding_source=STRING,
    card_summary=STRING,
    card_expiry=STRING,
    country_iso=STRING,
    subdivision_iso=STRING,
    city=STRING,
    postal_code=STRING,
    time_zone=STRING,
    is_anonymized=BOOLEAN,
    status=STRING,
    legacy_payment_method_id=STRING,
    legacy_exporting_source=STRING,
    provider_merchant_account=STRING,
    provider_user_reference=STRING,
    record_created=TIMESTAMP,
    record_updated=TIMESTAMP,
)

SUBSCRIPTION_CORE = struct(
    global_subscription_id=STRING,
    region=STRING,
    tenant=STRING,
    realm=STRING,
    origin=STRING,
    status=STRING,
    started_with_free_trial=BOOLEAN,
    in_free_trial=BOOLEAN,
    subscribed_in_site=STRING,
    purchase_territory=STRING,
    provider_type=STRING,
    provider_name=STRING,
    direct_subscription_type=STRING,
    direct_affiliate=STRING,
    price_plan_id=LONG,
    plan_market=STRING,
    launch_wave=STRING,
    product_type=STRING,
    bundle=BOOLEAN,
    product_name=STRING,
    tier_type=STRING,
    campaign_code=STRING,
    campaign_id=STRING,
    campaign_name=STRING,
    campaign_type=STRING,
    internal_name=STRING,
    price_plan_type=STRING,
    payment_period=STRING,
    period_frequency=INT,
    plan_price=DOUBLE,
    plan_currency=STRING,
    currency_decimal_points=INT,
    start_date=TIMESTAMP,
    direct_affiliate_start_date=TIMESTAMP,
    next_renewal_date=TIMESTAMP,
    next_retry_date=TIMESTAMP,
    end_date=TIMESTAMP,
    cancellation_date=TIMESTAMP,
    termination_code=STRING,
    minimum_term_end_date=TIMESTAMP,
    instalment_type=STRING,
    home_territory_code=STRING,
    home_territory_expiration_date=TIMESTAMP,
    base_subscription_id=STRING,
    previous_subscription_global_id=STRING,
    user_id=STRING,
    iap_iap_subscription_id=STRING,
    email=STRING,
    test_user=BOOLEAN,
    registered_timestamp=TIMESTAMP,
    last_login_timestamp=TIMESTAMP,
)

SUBSCRIPTIONS = struct(
    SUBSCRIPTION_CORE,
    ACCOUNTING,
    retention_offer=BOOLEAN,
    contract_id=STRING,
    fulfiller_partner_id=STRING,
    fulfiller_partner_sku=STRING,
    plan_instalments=INT,
    remaining_instalments=INT,
    renewal_cycle_start_date=TIMESTAMP,
    created=TIMESTAMP,
    updated=TIMESTAMP,
    termination_date=TIMESTAMP,
    termination_reason=STRING,
    anonymous=BOOLEAN,
    direct_price_plan_change_date=TIMESTAMP,
    direct_payment_method_id=STRING,
    iap_provider=STRING,
    iap_provider_user_id=STRING,
    iap_original_provider_payment_reference=STRING,
    iap_pause_date=TIMESTAMP,
    iap_pause_code=STRING,
    iap_pause_reason=STRING,
    partner_partner_id=STRING,
    partner_sku=STRING,
    partner_external_subscription_id=STRING,
    partner_external_user_id=STRING,
)

LEDGER_CORE = struct(
    transaction_id=STRING,
    transition_index=INT,
    realm=STRING,
    region=STRING,
    created=TIMESTAMP,
    occurred=TIMESTAMP,
    invoice_start=TIMESTAMP,
    invoice_end=TIMESTAMP,
    source_type=STRING,
    currency_code=STRING,
    event_type=STRING,
    payment_type=STRING,
    reason=STRING,
    payment_provider=STRING,
    is_post_launch=BOOLEAN,
    payment_method_type=STRING,
    card_provider=STRING,
    funding_source=STRING,
    plan_market=STRING,
    launch_wave=STRING,
    product_type=STRING,
    product_name=STRING,
    tier_type=STRING,
    campaign_name=STRING,
    internal_name=STRING,
    price_plan_type=STRING,
    payment_period=STRING,
    period_frequency=INT,
    plan_price=DOUBLE,
    plan_currency=STRING,
    currency_decimal_points=INT,
    direct_affiliate=STRING,
    billed_amount=DOUBLE,
    tax_amount=DOUBLE,
    revenue_amount=DOUBLE,
    tax_rate=DOUBLE,
    tax_country=STRING,
    user_id=STRING,
    event_id=STRING,
    original_transaction_id=STRING,
    provider_reference=STRING,
    merchant_account=STRING,
    payment_method_id=STRING,
    global_subscription_id=STRING,
    base_subscription_id=STRING,
    previous_subscription_global_id=STRING,
    price_plan_id=LONG,
    test_user=BOOLEAN,
    email=STRING,
)

LEDGER = struct(
    LEDGER_CORE,
    ACCOUNTING,
    origin=STRING,
    purchase_territory=STRING,
    start_date=TIMESTAMP,
    direct_affiliate_start_date=TIMESTAMP,
    instalment_type=STRING,
    bundle=BOOLEAN,
    retention_offer=BOOLEAN,
    campaign_type=STRING,
    plan_instalments=INT,
    subscription_status=STRING,
    termination_date=TIMESTAMP,
    # The remaining payment event columns, included so the ledger can be used in place of the events.
    x_tenant=STRING,
    x_user_home_market=STRING,
    next_retry=TIMESTAMP,
    refund_source=STRING,
    tax_description=STRING,
    number_of_installments=INT,
    legacy_exporting_source=STRING,
    source_reference=STRING,
    billed_minor=LONG,
    tax_minor=LONG,
    service_start=TIMESTAMP,
    service_end=TIMESTAMP,
)
