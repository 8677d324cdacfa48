-- One row per price plan and campaign.
WITH plan AS (SELECT record.pricePlan AS p FROM raw_price_plans WHERE record.pricePlan.id IS NOT NULL),
product AS (SELECT record.product AS d FROM raw_products),
campaign AS (SELECT message_key, record.campaign AS c FROM raw_campaigns)
SELECT
    price_plan_id: p.id, campaign_key: message_key, realm: p.realm, plan_market: p.marketId,
    launch_wave: if(
        regexp_full_match(p.marketId, 'TG_MARKET_(BELGIUM|FRANCE|NETHERLANDS|POLAND)'), 'WAVE 2', NULL
    ),
    add_on_ids: d.addOnIds, main_product_ids: d.mainProductIds,
    bundling_member_ids: d.bundlingMemberIds, contract_id: d.contractId, bundle: d.bundle,
    fulfiller_partner_id: d.fulfillerPartnerId, fulfiller_partner_sku: d.fulfillerPartnerSku,
    product_type: d.productType, business_type: d.businessType,
    business_platform: d.businessPlatform, business_brand: d.businessBrand,
    revenue_type: d.revenueType, business_case: d.businessCase, product_name: d.name,
    tier_type: d.tierType, provider: p.provider,
    campaign_name: c.name, campaign_type: c.type, campaign_open_for_all: c.openForAll,
    campaign_allow_multiple_uses: c.allowMultipleUses, campaign_code: c.campaignCodeSummary.code,
    campaign_total_redemptions_max: c.campaignCodeSummary.totalRedemptionsMax,
    campaign_total_redemptions_left: c.campaignCodeSummary.totalRedemptionsLeft,
    campaign_number_of_vouchers: c.campaignCodeSummary.numberOfVouchers,
    internal_name: p.internalName, price_plan_type: p.type, retention_offer: p.retentionOffer,
    payment_period: p.period, plan_instalments: p.numberOfInstalments,
    period_frequency: p.numberOfPeriodsBetweenPayments, price: coalesce(p.price, 0),
    currency_decimal_points: coalesce(p.currencyDecimalPoints, 0),
    plan_price: price / 10 ** currency_decimal_points, plan_currency: p.currency,
    capabilities_provided: d.capabilitiesProvided
FROM plan
LEFT JOIN product ON d.id = p.productId
LEFT JOIN campaign ON c.pricePlanId = p.id
