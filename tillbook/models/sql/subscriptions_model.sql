-- Each subscription with its plan, user and sales channel.
-- uses: subscription_messages, subscriptions_flat, plan_catalog, users_model
WITH plan AS (
    SELECT DISTINCT ON (price_plan_id) *
    FROM plan_catalog
    ORDER BY campaign_name NULLS LAST, campaign_type NULLS LAST
)
SELECT
    global_subscription_id, flat.region, message.tenant, flat.realm, origin,
    status: replace(flat.status, 'STATUS_', ''), started_with_free_trial, in_free_trial,
    subscribed_in_site, purchase_territory,
    provider_type: coalesce(
        if(direct_payment_provider IS NULL, NULL, 'Direct'),
        if(iap_provider IS NULL, NULL, 'IAP'),
        if(partner_partner_id IS NULL, NULL, 'Partner')
    ),
    provider_name: coalesce(plan.provider, 'WEB'), direct_subscription_type, direct_affiliate,
    plan.price_plan_id, plan_market: replace(plan.plan_market, 'TG_MARKET_', ''), launch_wave,
    product_type: replace(plan.product_type, 'PRODUCT_TYPE_', ''), bundle, product_name,
    tier_type: replace(plan.tier_type, 'TIER_TYPE_', ''),
    campaign_code: coalesce(direct_campaign_code, iap_campaign_code),
    campaign_id: coalesce(direct_campaign_id, iap_campaign_id), campaign_name, campaign_type,
    internal_name, price_plan_type: replace(plan.price_plan_type, 'TYPE_', ''),
    payment_period: replace(plan.payment_period, 'PERIOD_', ''), period_frequency, plan_price,
    plan_currency, currency_decimal_points, start_date, direct_affiliate_start_date,
    next_renewal_date, next_retry_date, end_date, cancellation_date, termination_code,
    minimum_term_end_date: s.direct.minimunTermEndDate,
    instalment_type: replace(s.direct.subscriptionInstallment.instalmentType, 'TYPE_', ''),
    home_territory_code:
        coalesce(direct_verified_home_territory_code, iap_verified_home_territory_code),
    home_territory_expiration_date: coalesce(
        direct_verified_home_territory_expiration_date, iap_verified_home_territory_expiration_date
    ),
    base_subscription_id, previous_subscription_global_id, flat.user_id, iap_iap_subscription_id,
    email, test_user, registered_timestamp, last_login_timestamp
FROM subscriptions_flat AS flat
JOIN subscription_messages AS message ON s.globalSubscriptionId = global_subscription_id
LEFT JOIN plan ON plan.price_plan_id = flat.price_plan_id
LEFT JOIN users_model ON users_model.user_id = flat.user_id
