-- The second wave's distinct charges and refunds per day, market and product type.
-- uses: dated_ledger
SELECT region, occurred_day, event_type, launch_wave, plan_market, product_type,
    quantity: count(DISTINCT event_id)
FROM dated_ledger
WHERE launch_wave = 'WAVE 2'
    AND CASE event_type WHEN 'SUCCESSFUL' THEN created_day WHEN 'REFUNDED' THEN occurred_day END >= '2024-06-11'
GROUP BY ALL
