-- Open balances on listed provider references.
-- uses: open_charge_balances
SELECT transaction_id, transition_index, region, created, occurred, user_id, global_subscription_id,
    provider_reference, merchant_account, payment_provider, payment_method_type, funding_source,
    plan_market, product_name, plan_price, currency_code, billed_amount, tax_amount, revenue_amount,
    total_refunded, refund_amount
FROM open_charge_balances
WHERE provider_reference IN (SELECT key_value FROM lookup_keys WHERE list_name = 'refund_references')
