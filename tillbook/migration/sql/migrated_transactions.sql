-- Payments for subscriptions on replacement web plans.
-- uses: transaction_messages, subscriptions_flat, migration_plans
SELECT transaction_id: t.id, realm: t.realm, user_id: t.userId, created: t.created,
    global_subscription_id, price_plan_id, provider, plan_price: price / 100, plan_currency,
    price_plan_type, payment_period, internal_name, plan_market
FROM transaction_messages
JOIN subscriptions_flat ON global_subscription_id = t.source.reference
JOIN migration_plans USING (price_plan_id)
WHERE side = 'TARGET' AND t.realm = 'main'
