-- The exported subscriptions in four buckets.
-- uses: exported_items, mapped_targets, commerce_imports
WITH judged AS (
    SELECT *, moved: coalesce(
        user_known AND item.id IN (SELECT legacy_id FROM mapped_targets WHERE looks_moved)
            AND item.userId IN (SELECT legacy_id FROM commerce_imports WHERE outcome = 'OK'),
        false
    )
    FROM exported_items
), placed AS (
    SELECT 'EXPORTED' AS bucket, item FROM judged
    UNION ALL SELECT 'MIGRATED', item FROM judged WHERE moved
    UNION ALL SELECT 'FAILED_USER', item FROM judged WHERE NOT owner_known
    UNION ALL SELECT 'FAILED_OTHER', item FROM judged WHERE user_known AND NOT moved
)
SELECT buckets.bucket, total_count: count(placed.bucket),
    non_terminated_count: count(placed.bucket) FILTER (item.status IS DISTINCT FROM 'STATUS_TERMINATED'),
    terminated_count: count(*) FILTER (item.status = 'STATUS_TERMINATED'),
    legacy_user_count: count(DISTINCT item.userId)
FROM unnest(['EXPORTED', 'MIGRATED', 'FAILED_USER', 'FAILED_OTHER']) AS buckets(bucket)
LEFT JOIN placed ON placed.bucket = buckets.bucket
GROUP BY 1
