-- Everything live that users with duplicate subscriptions hold.
-- uses: subscription_status, duplicate_subscriptions
SELECT * EXCLUDE (in_active_scope, in_retail_scope)
FROM subscription_status SEMI JOIN duplicate_subscriptions USING (region, user_id)
WHERE in_active_scope
