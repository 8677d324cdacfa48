-- Active direct EMEA subscriptions of testers, or from before the launch.
-- uses: subscriptions_model
SELECT global_subscription_id, region, user_id, email, launch_wave, product_type, product_name,
    plan_market, status
FROM subscriptions_model
WHERE region = 'EMEA' AND status = 'ACTIVE' AND provider_type = 'Direct'
    AND product_name NOT ILIKE '%legacy%'
    AND (
        email ILIKE '%qa7probe%'
        OR start_date::DATE <= if(launch_wave IS NULL, DATE '2024-05-20', DATE '2024-06-10')
    )
