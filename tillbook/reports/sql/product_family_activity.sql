-- The rows on Latin American plans of the Arena products.
-- uses: subscription_and_payment_rows, plan_catalog_regional
SELECT * FROM subscription_and_payment_rows
WHERE price_plan_id IN (
    SELECT price_plan_id FROM plan_catalog_regional
    WHERE plan_region = 'LATAM' AND product_name ILIKE '%arena%'
)
