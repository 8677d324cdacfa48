-- Attempts of the second quarter of 2024 by funding source, plan and amount.
-- uses: dated_ledger
SELECT region, occurred_month: strftime(occurred, '%Y-%m'), source_type, currency_code, tax_country,
    event_type, payment_provider, direct_affiliate, card_provider, funding_source, payment_type,
    plan_market, product_type, product_name, tier_type, campaign_name, internal_name,
    price_plan_type, payment_period, period_frequency, plan_price, plan_currency,
    currency_decimal_points, billed_amount, tax_amount, revenue_amount, quantity: count(event_id)
FROM dated_ledger
WHERE event_type IN ('SUCCESSFUL', 'FAILED', 'RETRYING')
    AND occurred_day BETWEEN '2024-04-01' AND '2024-06-30'
GROUP BY ALL
