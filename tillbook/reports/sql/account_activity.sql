-- All rows of listed accounts, and testers' rows for the newest product.
-- uses: subscription_and_payment_rows, users_model, test_users
SELECT selection: 'LISTED', listing.*, email, test_user
FROM subscription_and_payment_rows AS listing JOIN users_model USING (user_id)
WHERE email IN (SELECT key_value FROM lookup_keys WHERE list_name = 'test_emails')
UNION ALL
SELECT 'TEST_USER', listing.*, email, test_user
FROM subscription_and_payment_rows AS listing JOIN test_users USING (user_id)
WHERE product_name ILIKE '%trio%' AND (
    row_kind = 'SUBSCRIPTION'
    OR row_state IN ('SUCCESSFUL', 'FAILED', 'RETRYING', 'REFUNDED', 'CHARGEBACK')
)
