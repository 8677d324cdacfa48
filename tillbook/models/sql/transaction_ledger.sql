-- The core columns of the ledger.
-- uses: dated_ledger
SELECT
    transaction_id, transition_index, realm, region, created, occurred, invoice_start, invoice_end,
    source_type, currency_code, event_type, payment_type, reason, payment_provider, is_post_launch,
    payment_method_type, card_provider, funding_source, plan_market, launch_wave, product_type,
    product_name, tier_type, campaign_name, internal_name, price_plan_type, payment_period,
    period_frequency, plan_price, plan_currency, currency_decimal_points, direct_affiliate,
    billed_amount, tax_amount, revenue_amount, tax_rate, tax_country, user_id, event_id,
    original_transaction_id, provider_reference, merchant_account, payment_method_id,
    global_subscription_id, base_subscription_id, previous_subscription_global_id, price_plan_id,
    test_user, email
FROM dated_ledger
