-- Distinct recent ledger lines at day grain.
-- uses: detail_lines
SELECT DISTINCT * EXCLUDE (transaction_id, transition_index)
FROM detail_lines
WHERE occurred_day >= '2024-07-10'
