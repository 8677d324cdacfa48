-- The status of every direct subscription at day grain.
-- uses: subscription_status
SELECT global_subscription_id, region, realm, origin, started_with_free_trial, in_free_trial,
    subscribed_in_site, purchase_territory, status, provider_type, provider_name,
    last_payment_provider, direct_affiliate, plan_market, launch_wave, product_type, product_name,
    tier_type, campaign_name, internal_name, price_plan_type, payment_period, period_frequency,
    plan_price, plan_currency, COLUMNS('^(.*)_date$')::DATE AS '\1_day', card_provider,
    funding_source, last_charge_created_day: last_charge_created::DATE, last_charge_result,
    last_charge_reason, last_invoice_start_day: last_invoice_start::DATE,
    last_invoice_end_day: last_invoice_end::DATE, last_invoice_amount, base_subscription_id,
    previous_subscription_global_id, user_id
FROM subscription_status
WHERE provider_type = 'Direct'
