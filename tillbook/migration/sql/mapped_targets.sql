-- Every subscription of the new system, with each directly sold legacy id that is mapped to it.
-- uses: subscription_messages
SELECT legacy_id: pair.legacyId, target_id: s.globalSubscriptionId, status: s.status,
    looks_moved: s.direct IS NOT NULL AND s.subscribedInSite = 'OLD_PORTAL'
FROM subscription_messages
LEFT JOIN (SELECT unnest(record.subscriptionMapping.subscriptionIds) AS pair FROM migration_records)
    ON pair.targetId = s.globalSubscriptionId AND contains(pair.legacyId, 'LEGACYWEB_')
