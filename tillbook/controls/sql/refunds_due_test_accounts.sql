-- Open balances on the accounts of marked testers.
-- uses: open_charge_balances, users_model
SELECT DISTINCT line.region, user_id, email: lower(payer.email), provider_reference,
    merchant_account, currency_code, payment_method_type, funding_source, billed_amount,
    total_refunded, refund_amount
FROM open_charge_balances AS line JOIN users_model AS payer USING (user_id)
WHERE payer.email ILIKE '%qa7probe%' AND product_name NOT ILIKE '%legacy%'
