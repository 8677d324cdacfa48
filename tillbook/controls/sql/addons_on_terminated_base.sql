-- Live add-ons whose base has ended.
-- uses: live_subscriptions, subscriptions_model
SELECT
    add_on_sub_id: add_on.global_subscription_id, add_on.region,
    add_on_provider_type: add_on.provider_type, add_on_product_type: add_on.product_type,
    add_on_status: add_on.status, base_provider_type: base.provider_type,
    base_product_type: base.product_type, base_status: base.status,
    base_termination_code: base.termination_code, base_sub_id: base.global_subscription_id,
    add_on.user_id
FROM live_subscriptions AS add_on
JOIN subscriptions_model AS base ON base.global_subscription_id = add_on.base_subscription_id
WHERE add_on_product_type = 'ADD_ON' AND base_product_type = 'MAIN' AND base_status = 'TERMINATED'
