-- The exported subscriptions, with whether their owner and their own user exist in the new system.
-- uses: users_model
WITH known AS (
    SELECT record.userMapping.legacyUserId FROM migration_records
    WHERE record.userMapping.userId IN (SELECT user_id FROM users_model)
)
SELECT *, owner_known: coalesce(account IN (FROM known), false),
    user_known: coalesce(item.userId IN (FROM known), false)
FROM (
    SELECT sent.legacyUserAccountId AS account, unnest(sent.subscription) AS item
    FROM (SELECT DISTINCT record.legacyExport AS sent FROM migration_records)
)
