-- Distinct automated payments per hour of creation and outcome.
-- uses: payment_events
SELECT region, created_day: created::DATE, created_hour: strftime(created, '%H'), event_type,
    quantity: count(DISTINCT event_id)
FROM payment_events
WHERE payment_type = 'AUTOMATED' AND created >= '2024-02-27 09:00:00'
    AND event_type IN ('CREATED', 'SUCCESSFUL', 'FAILED', 'RETRYING')
GROUP BY ALL
