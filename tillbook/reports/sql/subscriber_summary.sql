-- Counts of live direct subscriptions.
-- uses: subscriber_detail
SELECT COLUMNS(lambda c: NOT regexp_matches(c, '_id$|_amount$')), subscription_count: count(*)
FROM subscriber_detail
GROUP BY ALL
