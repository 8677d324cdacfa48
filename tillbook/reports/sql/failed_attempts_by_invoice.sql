-- Failures with their place among all steps of the invoice.
-- uses: attempt_log
SELECT user_id, invoice_id: t.invoiceId,
    attempt_number: row_number() OVER (
        PARTITION BY user_id, t.invoiceId
        ORDER BY updated_at NULLS FIRST, t.id NULLS FIRST, failure_reason NULLS FIRST, is_soft,
            service_start NULLS FIRST, service_end NULLS FIRST
    )::INT,
    transaction_id: t.id, attempt_timestamp: updated_at, service_start, service_end,
    event_type: if(is_soft, 'RETRYING', 'FAILED'), failure_reason
FROM attempt_log
QUALIFY failure_reason IS NOT NULL
