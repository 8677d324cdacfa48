-- Ledger lines with what was returned on their payment.
-- uses: dated_ledger, refund_totals
SELECT line.*, refunded_transaction_id: back.original_transaction_id,
    returned_minor: coalesce(back.refunded_minor, 0),
    returned: coalesce(back.total_refunded, 0)::DECIMAL(18, 2)
FROM dated_ledger AS line
LEFT JOIN refund_totals AS back ON back.original_transaction_id = line.event_id
