-- Each of Belgium's payment attempts since its launch.
-- uses: detail_lines, dated_ledger
SELECT transaction_id, transition_index, created, occurred, invoice_start, invoice_end,
    line.* EXCLUDE (
        transaction_id, transition_index, created_day, occurred_day, invoice_start_day, invoice_end_day
    )
FROM detail_lines AS line JOIN dated_ledger USING (transaction_id, transition_index)
WHERE line.plan_market = 'BELGIUM' AND line.occurred_day >= '2024-06-11'
    AND line.event_type IN ('SUCCESSFUL', 'FAILED', 'RETRYING')
