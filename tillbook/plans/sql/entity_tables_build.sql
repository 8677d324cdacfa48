-- Row and id counts of the flattened entities per region.
-- uses: flat_transaction_rows
SELECT entity, region: source_region, platform: 'CORE', row_count: count(*), id_count: count(DISTINCT id)
FROM (
    SELECT 'transaction' AS entity, source_region, t.id FROM flat_transaction_rows
    UNION ALL
    SELECT 'user', source_region, record.user.userId FROM raw_users WHERE record.user IS NOT NULL
    UNION ALL
    SELECT 'subscription', source_region, record.subscription.globalSubscriptionId
    FROM raw_subscriptions WHERE record.subscription IS NOT NULL
    UNION ALL
    SELECT 'paymentMethod', source_region, record.paymentMethod.id
    FROM raw_payment_methods WHERE record.paymentMethod IS NOT NULL
)
GROUP BY ALL
