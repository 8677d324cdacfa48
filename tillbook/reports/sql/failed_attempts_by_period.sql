-- Failures numbered per user and service period.
-- uses: attempt_log
SELECT user_id, service_start_day: service_start::DATE,
    attempt_number: row_number() OVER (
        PARTITION BY user_id, service_start::DATE
        ORDER BY t.created NULLS FIRST, t.id NULLS FIRST, failure_reason, is_soft,
            t.invoiceId NULLS FIRST, service_start, service_end NULLS FIRST
    )::INT,
    invoice_id: t.invoiceId, attempt_timestamp: t.created, service_start, service_end,
    event_type: if(is_soft, 'SOFT_FAILURE', 'HARD_FAILURE'), failure_reason
FROM attempt_log
WHERE t.currentState IS NOT NULL AND t.stateTransitions IS NOT NULL AND failure_reason IS NOT NULL
QUALIFY service_start >= '2024-04-01'
