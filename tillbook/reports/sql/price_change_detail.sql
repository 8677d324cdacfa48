-- Distinct successful charges for periods from the price change on.
-- uses: dated_ledger
SELECT DISTINCT region, realm, occurred_day, invoice_start_day, invoice_end_day, source_type,
    currency_code, tax_country, event_type, payment_provider, card_provider, funding_source,
    payment_type, plan_market, product_type, product_name, tier_type, campaign_name, internal_name,
    price_plan_type, payment_period, period_frequency, plan_price, plan_currency, billed_amount,
    tax_amount, revenue_amount, event_id, user_id, global_subscription_id
FROM dated_ledger
WHERE event_type = 'SUCCESSFUL' AND invoice_start_day >= '2024-07-04'
