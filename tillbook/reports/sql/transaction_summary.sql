-- Totals of the whole ledger.
-- uses: dated_ledger
SELECT region, realm, created_day, occurred_day, invoice_start_day, invoice_end_day, source_type,
    currency_code, tax_country, event_type, payment_provider, card_provider, funding_source,
    payment_type, plan_market, launch_wave, product_type, product_name, tier_type, campaign_name,
    internal_name, price_plan_type, payment_period, period_frequency, plan_price, plan_currency,
    quantity: count(event_id), total_charged: sum(billed)::DOUBLE, total_tax: sum(tax)::DOUBLE,
    total_revenue: sum(revenue)::DOUBLE
FROM dated_ledger
GROUP BY ALL
