-- Paid direct renewals of the coming month without a payment method fit to be charged.
-- uses: subscriptions_model, subscriptions_flat, payment_methods_model
SELECT global_subscription_id, held.region, held.user_id, email, product_name, plan_price, plan_currency,
    next_renewal_day: held.next_renewal_date::DATE, direct_payment_method_id,
    method_status: card.status, card_expiry,
    risk: CASE
        WHEN card.status IS NULL THEN 'NO_PAYMENT_METHOD'
        WHEN card.status <> 'VALID' THEN 'METHOD_NOT_VALID'
        WHEN last_day((card_expiry || '-01')::DATE) < next_renewal_day THEN 'CARD_EXPIRED'
    END
FROM subscriptions_model AS held
JOIN subscriptions_flat USING (global_subscription_id)
LEFT JOIN payment_methods_model AS card ON card.payment_method_id = direct_payment_method_id
WHERE held.status = 'ACTIVE' AND provider_type = 'Direct' AND plan_price > 0
    AND next_renewal_day BETWEEN '2025-01-15' AND '2025-02-15' AND risk IS NOT NULL
