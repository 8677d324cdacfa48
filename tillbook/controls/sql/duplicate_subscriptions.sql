-- Users with several live direct main subscriptions.
-- uses: live_subscriptions
SELECT region, user_id,
    subscription_details: list(
        struct_pack(product_name, status, start_date := start_date::DATE::TEXT, global_subscription_id)
        ORDER BY product_name NULLS FIRST, status, start_date::DATE NULLS FIRST, global_subscription_id
    ),
    subscription_count: count(*)::INT
FROM live_subscriptions
WHERE provider_type = 'Direct' AND product_type = 'MAIN' AND user_id IS NOT NULL
GROUP BY region, user_id
HAVING count(*) > 1
