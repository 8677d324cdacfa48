-- The last message of each payment method.
-- uses: payment_method_versions
SELECT DISTINCT ON (payment_method_id) * EXCLUDE (source_region, broker_offset)
FROM payment_method_versions
ORDER BY broker_offset DESC
