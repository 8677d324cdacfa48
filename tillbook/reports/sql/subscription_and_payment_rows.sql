-- Subscriptions and ledger lines in one listing.
-- uses: subscriptions_model, transaction_ledger
SELECT row_kind: 'SUBSCRIPTION', row_id: global_subscription_id, transition_index: NULL::INT, region,
    user_id, global_subscription_id, price_plan_id, plan_market, product_name, row_state: status,
    row_time: start_date, row_amount: plan_price
FROM subscriptions_model
UNION ALL
SELECT 'PAYMENT', transaction_id, transition_index, region, user_id, global_subscription_id,
    price_plan_id, plan_market, product_name, event_type, occurred, billed_amount
FROM transaction_ledger
