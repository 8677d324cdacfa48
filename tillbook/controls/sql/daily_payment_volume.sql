-- Distinct charges and refunds per day and launch wave.
-- uses: dated_ledger
SELECT region, occurred_day, event_type, launch_wave, quantity: count(DISTINCT event_id)
FROM dated_ledger
WHERE CASE event_type
    WHEN 'SUCCESSFUL' THEN created >= '2024-06-10 23:00:00'
    WHEN 'REFUNDED' THEN occurred >= '2024-06-20 23:00:00'
END
GROUP BY ALL
