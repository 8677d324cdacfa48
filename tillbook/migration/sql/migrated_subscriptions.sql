-- Live subscriptions on replacement plans.
-- uses: subscriptions_flat, absorption_plans
SELECT global_subscription_id, held.realm, user_id, direct_subscription_type,
    status: replace(held.status, 'STATUS_', ''), base_subscription_id, termination_code,
    termination_reason, started_with_free_trial, in_free_trial, start_day: start_date::DATE,
    end_day: end_date::DATE, next_renewal_day: next_renewal_date::DATE,
    cancellation_day: cancellation_date::DATE, termination_day: termination_date::DATE,
    purchase_territory, direct_affiliate, iap_pause_day: iap_pause_date::DATE, iap_pause_reason,
    iap_pause_code, price_plan_id, plan_price: price / 100, payment_period, period_frequency,
    price_plan_type, provider, internal_name, plan_market
FROM subscriptions_flat AS held JOIN absorption_plans USING (price_plan_id)
WHERE side = 'TARGET' AND lower(held.realm) = 'main'
    AND held.status IN ('STATUS_ACTIVE', 'STATUS_CANCELED')
