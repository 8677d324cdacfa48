-- The distinct ledger lines under the older rules; only EMEA keeps the time of day.
-- uses: ledger_lines
SELECT DISTINCT
    region, realm,
    date_trunc(
        if(region = 'EMEA', 'microsecond', 'day'),
        COLUMNS(['created', 'occurred', 'invoice_start', 'invoice_end'])
    ) AS '\0',
    source_type, currency_code, tax_country, event_type, payment_provider, direct_affiliate,
    payment_method_type, card_provider, funding_source, payment_type, plan_market, launch_wave,
    product_type, product_name, tier_type, campaign_name, internal_name, price_plan_type,
    payment_period, period_frequency, plan_price, plan_currency, currency_decimal_points,
    global_subscription_id, base_subscription_id, previous_subscription_global_id, user_id, event_id,
    original_transaction_id, provider_reference, merchant_account, billed_amount, tax_amount,
    revenue_amount
FROM ledger_lines
WHERE rules = 'legacy'
