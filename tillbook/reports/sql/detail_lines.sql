-- Every ledger line at day grain, as the listings show it.
-- uses: dated_ledger
SELECT transaction_id, transition_index, region, realm, created_day, occurred_day,
    invoice_start_day, invoice_end_day, source_type, currency_code, tax_country, event_type,
    payment_provider, card_provider, funding_source, payment_type, plan_market, launch_wave,
    product_type, product_name, tier_type, campaign_name, internal_name, price_plan_type,
    payment_period, period_frequency, plan_price, plan_currency, direct_affiliate, user_id, event_id,
    provider_reference, original_transaction_id, previous_subscription_global_id, billed_amount,
    tax_amount, revenue_amount
FROM dated_ledger
