-- App-store subscription ids on record and in the sales reports.
-- uses: store_sales, subscriptions_model
WITH recorded AS (
    SELECT store_subscription_id: iap_iap_subscription_id, held: count(*),
        live: count(*) FILTER (status IN ('ACTIVE', 'CANCELED'))
    FROM subscriptions_model WHERE provider_type = 'IAP' GROUP BY ALL
), reported AS (
    SELECT Store_Subscription_ID AS id, lines: count(*), net: sum(Units), last_day: max(Report_Date)
    FROM store_sales GROUP BY ALL
)
SELECT store_subscription_id: coalesce(store_subscription_id, id),
    finding: if(held IS NULL, 'UNKNOWN_SUBSCRIPTION', if(lines IS NULL, 'NOT_REPORTED', 'MATCHED')),
    subscription_count: coalesce(held, 0), live_count: coalesce(live, 0),
    report_line_count: coalesce(lines, 0), net_units: coalesce(net, 0)::BIGINT,
    last_report_day: last_day
FROM recorded FULL JOIN reported ON id = store_subscription_id
WHERE coalesce(recorded.store_subscription_id, id) IS NOT NULL
