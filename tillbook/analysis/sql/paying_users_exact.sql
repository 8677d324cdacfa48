-- The exact numbers that the sketches of paying users estimate.
-- uses: payment_events
SELECT region: coalesce(region, 'ALL'), period_label: coalesce(month, 'ALL'), charge_count: count(*),
    paying_users: count(DISTINCT user_id)
FROM (SELECT *, strftime(occurred, '%Y-%m') AS month FROM payment_events)
WHERE event_type = 'SUCCESSFUL' AND billed_minor > 0 AND user_id IS NOT NULL AND month IS NOT NULL
GROUP BY CUBE (region, month)
