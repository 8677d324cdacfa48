-- The subscriptions that are still running.
-- uses: subscriptions_model
SELECT * FROM subscriptions_model WHERE status IN ('ACTIVE', 'CANCELED')
