-- Totals of successful charges for periods from the price change on.
-- uses: transaction_summary
SELECT * EXCLUDE (created_day, launch_wave, quantity, total_charged, total_tax, total_revenue),
    quantity: sum(quantity)::BIGINT, sum(COLUMNS('^total_.*')::DECIMAL(18, 2))::DOUBLE AS '\0'
FROM transaction_summary
WHERE event_type = 'SUCCESSFUL' AND invoice_start_day >= '2024-07-04'
GROUP BY ALL
