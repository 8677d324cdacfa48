-- Live direct subscriptions whose renewal is missing or more than a period ahead.
-- uses: live_subscriptions
SELECT
    global_subscription_id, user_id, realm, region, plan_market, provider_type, provider_name,
    subscribed_in_site, status, start_day: start_date::DATE, next_retry_day: next_retry_date::DATE,
    product_type, tier_type, product_name, payment_period, instalment_type, period_frequency,
    next_renewal_day: next_renewal_date::DATE, next_renewal_check: 'not expected'
FROM live_subscriptions
JOIN (VALUES ('MONTH', 1), ('YEAR', 12)) AS periods(payment_period, months) USING (payment_period)
WHERE provider_type = 'Direct'
    AND coalesce(next_renewal_day > DATE '2025-01-15' + to_months(months * period_frequency), true)
