-- Monthly success rates per provider and payment type.
-- uses: payment_events
SELECT region, occurred_month: strftime(occurred, '%m-%Y'), payment_provider, payment_type,
    successful: count(*) FILTER (event_type = 'SUCCESSFUL'), failed: count(*) - successful,
    attempt_count: count(*), auth_rate: floor(10000 * successful / attempt_count + 0.5) / 100
FROM payment_events
WHERE event_type IN ('SUCCESSFUL', 'FAILED', 'RETRYING') AND payment_provider IS NOT NULL
    AND occurred >= '2024-05-01'
GROUP BY 1, 2, 3, 4
