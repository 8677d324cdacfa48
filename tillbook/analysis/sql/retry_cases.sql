-- Retried payments with their first reason and their outcome.
-- uses: payment_events
SELECT transaction_id, created,
    first_reason: first(reason ORDER BY transition_index) FILTER (event_type = 'RETRYING'),
    recovered: CASE
        WHEN 'SUCCESSFUL' IN list(event_type) THEN true
        WHEN 'FAILED' IN list(event_type) THEN false
    END
FROM payment_events
WHERE created IS NOT NULL
GROUP BY 1, 2
HAVING 'RETRYING' IN list(event_type)
