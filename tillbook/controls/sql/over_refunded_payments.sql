-- Payments with more returned than collected.
-- uses: payment_events, refund_totals
SELECT transaction_id, region, user_id, created, payment_provider, currency_code,
    collected_minor: coalesce(max(billed_minor) FILTER (event_type = 'SUCCESSFUL'), 0), refunded_minor,
    refund_count: count(*) FILTER (event_type = 'REFUNDED'),
    chargeback_count: count(*) FILTER (event_type = 'CHARGEBACK'),
    excess_minor: -refunded_minor - collected_minor
FROM payment_events JOIN refund_totals AS back ON back.original_transaction_id = transaction_id
GROUP BY 1, 2, 3, 4, 5, 6, 8
HAVING excess_minor > 0 AND refunded_minor < 0
