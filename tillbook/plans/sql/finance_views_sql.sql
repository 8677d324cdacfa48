-- Settled money by the status and last charge of its subscription.
-- uses: dated_ledger, subscription_status
SELECT line.region, currency_code, held.status, last_charge_result,
    subscription_count: count(DISTINCT global_subscription_id), line_count: count(*),
    total_charged: sum(billed)::DOUBLE
FROM dated_ledger AS line JOIN subscription_status AS held USING (global_subscription_id)
WHERE event_type IN ('SUCCESSFUL', 'REFUNDED', 'CHARGEBACK')
GROUP BY ALL
