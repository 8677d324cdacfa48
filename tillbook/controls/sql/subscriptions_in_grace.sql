-- Active direct subscriptions that are due, per due day.
-- uses: subscriptions_model
SELECT region, next_renewal_day: next_renewal_date::DATE, subscription_count: count(*)
FROM subscriptions_model
WHERE status = 'ACTIVE' AND provider_type = 'Direct' AND next_renewal_day <= '2025-01-15'
GROUP BY ALL
