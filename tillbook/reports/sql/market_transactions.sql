-- Belgium's settled and pending lines for main products.
-- uses: detail_lines
SELECT DISTINCT * EXCLUDE (transaction_id, transition_index)
FROM detail_lines
WHERE plan_market = 'BELGIUM' AND product_type = 'MAIN' AND occurred_day >= '2024-06-10'
    AND event_type IN ('PENDING', 'SUCCESSFUL', 'REFUNDED', 'CHARGEBACK')
