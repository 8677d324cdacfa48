-- Unrefunded attempts above the plan price.
-- uses: transaction_ledger, refunded_ledger
SELECT *
FROM transaction_ledger JOIN (
    SELECT transaction_id, transition_index, refunded_transaction_id, total_refunded: returned::DOUBLE
    FROM refunded_ledger
    WHERE event_type IN ('SUCCESSFUL', 'FAILED', 'RETRYING') AND created_day >= '2024-01-01'
        AND returned = 0 AND if(region = 'AMER', revenue, billed) > plan_price::DECIMAL(18, 4)
) USING (transaction_id, transition_index)
