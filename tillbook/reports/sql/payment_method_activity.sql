-- Use of each kind of payment method.
-- uses: dated_ledger
SELECT region, payment_method_type: upper(payment_method_type), funding_source: upper(funding_source),
    last_occurred_day: max(occurred_day), quantity: count(event_id)
FROM dated_ledger
WHERE event_type IN ('SUCCESSFUL', 'FAILED', 'RETRYING', 'REFUNDED')
GROUP BY ALL
