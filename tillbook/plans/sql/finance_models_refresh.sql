-- Row, id and user counts of the five models.
-- uses: plan_catalog, users_model, payment_methods_model, subscriptions_model, transaction_ledger
SELECT table_name: 'plan_catalog', row_count: count(*), id_count: count(DISTINCT price_plan_id),
    user_count: NULL::BIGINT
FROM plan_catalog
UNION ALL
SELECT 'users_model', count(*), count(DISTINCT user_id), count(DISTINCT user_id) FROM users_model
UNION ALL
SELECT 'payment_methods_model', count(*), count(DISTINCT payment_method_id), count(DISTINCT user_id)
FROM payment_methods_model
UNION ALL
SELECT 'subscriptions_model', count(*), count(DISTINCT global_subscription_id), count(DISTINCT user_id)
FROM subscriptions_model
UNION ALL
SELECT 'transaction_ledger', count(*), count(DISTINCT transaction_id), count(DISTINCT user_id)
FROM transaction_ledger
