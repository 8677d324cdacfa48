-- Counts of the direct main subscriptions begun in Belgium since its launch.
-- uses: direct_subscribers
SELECT COLUMNS(lambda c: NOT regexp_matches(c, '_id$|^last_charge|^last_invoice|^card_|^funding_')),
    subscription_count: count(*)
FROM direct_subscribers
WHERE plan_market = 'BELGIUM' AND product_type = 'MAIN' AND start_day >= '2024-06-11'
    AND status IN ('ACTIVE', 'CANCELED', 'TERMINATED')
GROUP BY ALL
