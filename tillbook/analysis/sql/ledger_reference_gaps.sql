-- Counts of payments with a reference that names nothing.
-- uses: transaction_messages, subscriptions_model, payment_methods_model, users_model
SELECT payment.region, created_month: strftime(t.created, '%Y-%m'), transaction_count: count(*),
    no_subscription_count: count(*) - count(global_subscription_id),
    no_plan_count: count(global_subscription_id) - count(price_plan_id),
    no_method_count: count(*) - count(payment_method_id), no_user_count: count(*) - count(payer.user_id)
FROM transaction_messages AS payment
LEFT JOIN subscriptions_model ON global_subscription_id = t.source.reference
LEFT JOIN payment_methods_model ON payment_method_id = t.paymentMethodId
LEFT JOIN users_model AS payer ON payer.user_id = t.userId
GROUP BY ALL
