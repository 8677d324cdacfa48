-- Pending direct debits whose very next line is a success within the hour.
-- uses: transaction_ledger
SELECT DISTINCT region, provider_reference, plan_market, payment_method_type, funding_source,
    pending_day: occurred::DATE, settled_day: after.occurred::DATE
FROM (
    SELECT *, lead(struct_pack(event_type, occurred)) OVER (
        PARTITION BY provider_reference ORDER BY occurred, event_type, transaction_id, transition_index
    ) AS after
    FROM transaction_ledger
    WHERE funding_source = 'IDEAL_RECURRING' AND event_type IN ('PENDING', 'SUCCESSFUL')
        AND provider_reference IS NOT NULL AND occurred IS NOT NULL
)
WHERE event_type = 'PENDING' AND after.event_type = 'SUCCESSFUL'
    AND after.occurred < occurred + to_hours(1)
