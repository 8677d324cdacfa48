-- The narrow catalogue with each market's sales region.
-- uses: plan_catalog
SELECT DISTINCT
    price_plan_id, campaign_name, realm,
    plan_region: CASE
        WHEN plan_market = 'TG_MARKET_UNITED_STATES' THEN 'AMER'
        -- The markets of Latin America and the Caribbean.
        WHEN regexp_extract(plan_market, '^TG_MARKET_(.+)$', 1) IN regexp_extract_all('
            ANGUILLA ANTIGUA_AND_BARBUDA ARGENTINA ARUBA BAHAMAS BARBADOS BELIZE BOLIVIA BRAZIL
            BRITISH_VIRGIN_ISLANDS CAYMAN_ISLANDS CHILE COLOMBIA COSTA_RICA CURACAO DOMINICA
            DOMINICAN_REPUBLIC ECUADOR EL_SALVADOR GRENADA GUATEMALA GUYANA HAITI HONDURAS JAMAICA
            MEXICO MONTSERRAT NICARAGUA PANAMA PARAGUAY PERU ST_KITTS_AND_NEVIS ST_LUCIA
            ST_VINCENT_AND_GRENADINES SURINAME TRINIDAD_AND_TOBAGO TURKS_AND_CAICOS URUGUAY VENEZUELA
        ', '\w+') THEN 'LATAM'
        ELSE 'EMEA'
    END,
    plan_market, launch_wave, add_on_id: add_on_ids[1], main_product_id: main_product_ids[1],
    bundling_member_id: bundling_member_ids[1], contract_id, bundle, fulfiller_partner_id,
    fulfiller_partner_sku, product_type, business_type, business_platform, business_brand,
    revenue_type, business_case, product_name, tier_type, provider, internal_name, price_plan_type,
    retention_offer, payment_period, plan_instalments, period_frequency, price,
    currency_decimal_points, plan_price, plan_currency, capabilities_provided
FROM plan_catalog
