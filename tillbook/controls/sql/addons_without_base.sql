-- Live add-ons that name no base.
-- uses: live_subscriptions
SELECT * FROM live_subscriptions
WHERE product_type = 'ADD_ON' AND provider_type IS NOT NULL AND base_subscription_id IS NULL
