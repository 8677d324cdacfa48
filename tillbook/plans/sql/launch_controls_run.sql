-- Row counts of the nine launch checks per region.
-- uses: daily_payment_volume, subscriptions_in_grace, recurring_billing_by_hour, duplicate_charges
-- uses: duplicate_subscription_detail, instant_debit_settlements, suspected_test_subscriptions
-- uses: refunds_due_test_accounts, live_addons
WITH found(check_name, counts) AS (
    SELECT 'daily_payment_volume', histogram(region) FROM daily_payment_volume
    UNION ALL SELECT 'subscriptions_in_grace', histogram(region) FROM subscriptions_in_grace
    UNION ALL SELECT 'recurring_billing_by_hour', histogram(region) FROM recurring_billing_by_hour
    UNION ALL SELECT 'duplicate_charges', histogram(region) FROM duplicate_charges
    UNION ALL SELECT 'duplicate_subscription_detail', histogram(region) FROM duplicate_subscription_detail
    UNION ALL SELECT 'instant_debit_settlements', histogram(region) FROM instant_debit_settlements
    UNION ALL SELECT 'suspected_test_subscriptions', histogram(region) FROM suspected_test_subscriptions
    UNION ALL SELECT 'refunds_due_test_accounts', histogram(region) FROM refunds_due_test_accounts
    UNION ALL SELECT 'live_addons', histogram(region) FROM live_addons
)
SELECT check_name, region, row_count: coalesce(counts[region], 0)::BIGINT
FROM (SELECT *, unnest(['AMER', 'LATAM', 'EMEA', 'APAC']) AS region FROM found)
