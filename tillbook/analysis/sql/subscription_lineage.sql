-- Each subscription's root, found by walking its chain one step at a time.
-- uses: subscriptions_flat
WITH RECURSIVE link AS (
    SELECT id: global_subscription_id, previous: previous_subscription_global_id, start_date
    FROM subscriptions_flat
), walk AS (
    SELECT [id] AS path, previous, start_date FROM link
    UNION ALL
    SELECT path || [id], link.previous, link.start_date
    FROM walk JOIN link ON id = walk.previous
    WHERE id NOT IN path
)
SELECT DISTINCT ON (path[1]) global_subscription_id: path[1],
    chain_end: if(previous IS NULL, 'FIRST', if(previous IN path, 'LOOP', 'BROKEN')),
    root_subscription_id: if(chain_end = 'LOOP', NULL, path[-1]),
    root_start_date: if(chain_end = 'LOOP', NULL, start_date),
    switch_count: if(chain_end = 'LOOP', NULL, len(path) - 1)
FROM walk
ORDER BY len(path) DESC
