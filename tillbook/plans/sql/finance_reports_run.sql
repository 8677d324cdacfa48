-- Row and item counts of the seven reports per region.
-- uses: royalties_report, subscriber_summary, subscriber_detail, transaction_summary
-- uses: transaction_detail, price_change_summary, price_change_detail
WITH found(report, entries) AS (
    SELECT 'royalties_report', list((region, quantity)) FROM royalties_report
    UNION ALL SELECT 'subscriber_summary', list((region, subscription_count)) FROM subscriber_summary
    UNION ALL SELECT 'subscriber_detail', list((region, 1)) FROM subscriber_detail
    UNION ALL SELECT 'transaction_summary', list((region, quantity)) FROM transaction_summary
    UNION ALL SELECT 'transaction_detail', list((region, 1)) FROM transaction_detail
    UNION ALL SELECT 'price_change_summary', list((region, quantity)) FROM price_change_summary
    UNION ALL SELECT 'price_change_detail', list((region, 1)) FROM price_change_detail
), regional AS (
    SELECT report, region, items: coalesce([e[2] FOR e IN entries IF e[1] = region], [])
    FROM (SELECT *, unnest(['AMER', 'LATAM', 'EMEA', 'APAC']) AS region FROM found)
)
SELECT report, region, row_count: len(items), item_count: coalesce(list_sum(items), 0)::BIGINT
FROM regional
