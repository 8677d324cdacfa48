-- Successful charges that have not been returned in full.
-- uses: refunded_ledger
SELECT *, total_refunded: returned::DOUBLE, refund_amount: -(billed + returned)::DOUBLE
FROM refunded_ledger
WHERE event_type = 'SUCCESSFUL' AND billed + returned > 0
