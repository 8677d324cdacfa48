-- Totals of the settled events of payments created since July 2024.
-- uses: transaction_summary
SELECT * FROM transaction_summary
WHERE created_day >= '2024-07-01' AND event_type IN ('SUCCESSFUL', 'REFUNDED', 'CHARGEBACK')
