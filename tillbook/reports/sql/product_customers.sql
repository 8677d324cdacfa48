-- The newest product's rows since its launch, with each row's own user.
-- uses: subscription_and_payment_rows, users_model
SELECT listing.*, email, test_user
FROM subscription_and_payment_rows AS listing LEFT JOIN users_model USING (user_id)
WHERE product_name ILIKE '%trio%' AND row_time >= '2024-07-25 05:00:00'
