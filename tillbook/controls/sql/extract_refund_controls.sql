-- The lines of the older ledger that each refund-based control flags.
-- uses: transaction_extract, users_model
WITH returned AS (
    SELECT event_id: original_transaction_id, total: sum(billed_amount::DECIMAL(20, 2))
    FROM transaction_extract
    WHERE event_type IN ('REFUNDED', 'CHARGEBACK')
    GROUP BY original_transaction_id
), balances AS (
    SELECT line.*, total_refunded: coalesce(total, 0)::DOUBLE,
        refund_amount: (-(billed_amount::DECIMAL(20, 2) + coalesce(total, 0)))::DOUBLE
    FROM transaction_extract AS line LEFT JOIN returned USING (event_id)
)
SELECT control: 'OVERBILLED', * FROM balances
WHERE event_type IN ('SUCCESSFUL', 'FAILED', 'RETRYING') AND total_refunded = 0
    AND if(region = 'AMER', revenue_amount, billed_amount) > plan_price
    AND CASE region
        WHEN 'LATAM' THEN occurred::DATE >= '2024-03-21'
        WHEN 'EMEA' THEN created::DATE >= if(launch_wave IS NULL, DATE '2024-05-20', DATE '2024-06-11')
        ELSE created::DATE >= '2024-01-01'
    END
UNION ALL
SELECT 'TEST_ACCOUNT', * FROM balances
WHERE event_type = 'SUCCESSFUL' AND refund_amount < 0 AND product_name NOT ILIKE '%legacy%'
    AND user_id IN (SELECT user_id FROM users_model WHERE email ILIKE '%qa7probe%')
UNION ALL
SELECT 'LISTED_REFERENCE', * FROM balances
WHERE event_type = 'SUCCESSFUL' AND refund_amount < 0
    AND provider_reference IN (SELECT key_value FROM lookup_keys WHERE list_name = 'refund_references')
