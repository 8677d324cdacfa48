-- Direct subscriptions that switched onto an instalment plan.
-- uses: direct_subscribers, subscriptions_model
SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^last_|^card_|^funding_|^launch_wave')),
    previous_price_plan_type: (
        SELECT earlier.price_plan_type FROM subscriptions_model AS earlier
        WHERE earlier.global_subscription_id = later.previous_subscription_global_id
    )
FROM direct_subscribers AS later
WHERE price_plan_type = 'INSTALMENTS' AND previous_subscription_global_id IS NOT NULL
