-- The listed users' charges and refunds in the older ledger, with the payer's account.
-- uses: transaction_extract, users_model
SELECT line.*, email, test_user
FROM transaction_extract AS line LEFT JOIN users_model USING (user_id)
WHERE event_type IN ('SUCCESSFUL', 'REFUNDED')
    AND user_id IN (SELECT key_value FROM lookup_keys WHERE list_name = 'audit_users')
