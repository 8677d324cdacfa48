-- Each subscription's nested record once, as s.
SELECT DISTINCT ON (message_key) region: source_region, tenant, s: record.subscription
FROM raw_subscriptions
WHERE record.subscription.globalSubscriptionId IS NOT NULL
