-- The money returned on each payment.
-- uses: dated_ledger
SELECT original_transaction_id, reversal_count: count(*),
    refunded_minor: sum(coalesce(billed_minor, 0))::BIGINT, total_refunded: sum(billed)::DOUBLE
FROM dated_ledger
WHERE event_type IN ('REFUNDED', 'CHARGEBACK')
GROUP BY ALL
