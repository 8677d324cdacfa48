-- The newest provider's distinct attempts.
-- uses: dated_ledger
SELECT DISTINCT region, occurred_day, payment_provider, payment_type, event_type, event_id, user_id,
    global_subscription_id
FROM dated_ledger
WHERE event_type IN ('SUCCESSFUL', 'FAILED', 'RETRYING') AND payment_provider = 'ALDER'
    AND occurred_day > '2024-06-24'
