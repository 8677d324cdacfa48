-- Flattened plans with every combination of their product's lists and their campaigns.
WITH plan AS (SELECT unnest(record.pricePlan) FROM raw_price_plans WHERE record.pricePlan IS NOT NULL),
product AS (
    SELECT listed.* REPLACE (
        a.id AS addOnIds, m.id AS mainProductIds, b.id AS bundlingMemberIds, c.id AS capabilitiesProvided
    )
    FROM (SELECT unnest(record.product) FROM raw_products) AS listed
    LEFT JOIN unnest(addOnIds) AS a(id) ON true
    LEFT JOIN unnest(mainProductIds) AS m(id) ON true
    LEFT JOIN unnest(bundlingMemberIds) AS b(id) ON true
    LEFT JOIN unnest(capabilitiesProvided) AS c(id) ON true
),
campaign AS (
    SELECT * EXCLUDE (campaignCodeSummary), campaignCodeSummary_code: campaignCodeSummary.code,
        campaignCodeSummary_totalRedemptionsMax: campaignCodeSummary.totalRedemptionsMax,
        campaignCodeSummary_totalRedemptionsLeft: campaignCodeSummary.totalRedemptionsLeft,
        campaignCodeSummary_numberOfVouchers: campaignCodeSummary.numberOfVouchers
    FROM (SELECT unnest(record.campaign) FROM raw_campaigns)
)
SELECT *
FROM (SELECT COLUMNS('.*') AS 'record_pricePlan_\0' FROM plan)
LEFT JOIN (SELECT COLUMNS('.*') AS 'record_product_\0' FROM product)
    ON record_product_id = record_pricePlan_productId
LEFT JOIN (SELECT COLUMNS('.*') AS 'record_campaign_\0' FROM campaign)
    ON record_campaign_pricePlanId = record_pricePlan_id
