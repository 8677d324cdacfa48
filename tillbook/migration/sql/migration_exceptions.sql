-- Mishandled subscriptions with their causes.
-- uses: exported_items, mapped_targets, commerce_imports
WITH mapped AS (SELECT unnest(record.userMapping) FROM migration_records),
troubled AS (
    SELECT 'USER_UNMAPPED' AS cause, * FROM exported_items ANTI JOIN mapped ON legacyUserId = account
    UNION ALL
    SELECT 'USER_TOMBSTONED', * FROM exported_items WHERE account IN (
        SELECT legacyUserId FROM mapped JOIN raw_users ON message_key = userId WHERE record IS NULL
    )
    UNION ALL
    SELECT 'NEVER_IMPORTED', * FROM exported_items
    SEMI JOIN mapped ON legacyUserId = account ANTI JOIN commerce_imports ON legacy_id = account
    UNION ALL
    SELECT 'IMPORT_FAILED', * FROM exported_items
    WHERE account IN (SELECT legacy_id FROM commerce_imports WHERE outcome <> 'OK')
)
SELECT cause, legacy_account_id: account, subscription_id: item.id, status: item.status,
    reached_target: coalesce(item.id IN (SELECT legacy_id FROM mapped_targets), false)
FROM troubled
UNION
SELECT 'UNTRACED_TARGET', NULL, target_id, status, true
FROM mapped_targets
WHERE looks_moved AND target_id NOT IN (
    SELECT target_id FROM mapped_targets JOIN exported_items ON item.id = legacy_id WHERE user_known
)
