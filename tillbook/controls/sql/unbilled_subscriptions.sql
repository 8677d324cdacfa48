-- Paid direct subscriptions that are live past their region's grace period.
-- uses: live_subscriptions, latest_charge
SELECT
    global_subscription_id, tenant, realm, region, status, provider_type, provider_name,
    direct_subscription_type, plan_market, product_type, bundle, product_name, tier_type,
    internal_name, price_plan_type, payment_period, period_frequency, plan_price, plan_currency,
    start_day: start_date::DATE, direct_affiliate_start_day: direct_affiliate_start_date::DATE,
    next_renewal_day: next_renewal_date::DATE, next_retry_day: next_retry_date::DATE,
    base_subscription_id, previous_subscription_global_id, user_id, email,
    registered_day: registered_timestamp::DATE, last_login_day: last_login_timestamp::DATE,
    last_charge_result, last_charge_created_day: last_charge_created::DATE,
    last_charge_occurred_day: last_charge_occurred::DATE,
    last_invoice_start_day: last_invoice_start::DATE, last_invoice_end_day: last_invoice_end::DATE
FROM live_subscriptions LEFT JOIN latest_charge ON source_reference = global_subscription_id
WHERE provider_type = 'Direct' AND plan_price > 0 AND CASE region
    WHEN 'EMEA' THEN DATE '2025-01-15' - next_renewal_day >= 16 AND launch_wave IS NOT NULL
    WHEN 'LATAM' THEN DATE '2025-01-15' - next_renewal_day >= 17 AND next_retry_date IS NULL
    ELSE DATE '2025-01-15' - next_renewal_day >= 19
END
