-- Counts of direct subscriptions of any status.
-- uses: direct_subscribers
SELECT COLUMNS(lambda c: NOT regexp_matches(c, '_id$|_amount$')), subscription_count: count(*)
FROM direct_subscribers
GROUP BY ALL
