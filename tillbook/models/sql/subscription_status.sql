-- Every subscription with its last charge and its scopes.
-- uses: subscriptions_model, latest_charge
SELECT
    global_subscription_id, region, realm, origin, started_with_free_trial, in_free_trial,
    subscribed_in_site, purchase_territory, status, provider_type, provider_name,
    last_payment_provider, direct_affiliate, plan_market, launch_wave, product_type, product_name,
    tier_type, campaign_name, internal_name, price_plan_type, payment_period, period_frequency,
    plan_price, plan_currency, start_date, direct_affiliate_start_date, next_renewal_date,
    next_retry_date, end_date, cancellation_date, card_provider, funding_source, last_charge_created,
    last_charge_occurred, last_charge_result, last_charge_reason, last_invoice_start,
    last_invoice_end, last_invoice_amount, base_subscription_id, previous_subscription_global_id,
    user_id,
    in_active_scope: coalesce(status IN ('ACTIVE', 'CANCELED') AND provider_type IS NOT NULL, false),
    in_retail_scope: in_active_scope AND provider_type <> 'Partner'
FROM subscriptions_model LEFT JOIN latest_charge ON source_reference = global_subscription_id
