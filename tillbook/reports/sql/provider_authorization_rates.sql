-- The newest provider's success rates, per day and overall.
-- uses: payment_events
SELECT grain, region, occurred_day: if(grain = 'DAY', occurred::DATE, NULL), payment_provider,
    payment_type, successful: count(*) FILTER (event_type = 'SUCCESSFUL'),
    failed: count(*) - successful, attempt_count: count(*),
    auth_rate: floor(10000 * successful / attempt_count + 0.5) / 100
FROM (SELECT *, unnest(['DAY', 'ALL']) AS grain FROM payment_events)
WHERE event_type IN ('SUCCESSFUL', 'FAILED', 'RETRYING') AND payment_provider = 'ALDER'
    AND occurred::DATE > '2024-06-24'
GROUP BY 1, 2, 3, 4, 5
