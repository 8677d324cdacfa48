-- Add-on refunds below the full price on a live partner base.
-- uses: transaction_ledger, live_subscriptions
SELECT * FROM transaction_ledger
WHERE event_type IN ('REFUNDED', 'CHARGEBACK') AND product_type = 'ADD_ON'
    AND plan_price::DECIMAL(18, 4) + billed_amount::DECIMAL(18, 4) > 0
    AND base_subscription_id IN (
        SELECT global_subscription_id FROM live_subscriptions
        WHERE provider_type = 'Partner' AND product_type = 'MAIN'
    )
