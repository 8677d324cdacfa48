-- Live, directly billed add-ons.
-- uses: subscription_status
SELECT * EXCLUDE (in_active_scope, in_retail_scope)
FROM subscription_status
WHERE in_active_scope AND provider_type = 'Direct' AND product_type = 'ADD_ON'
