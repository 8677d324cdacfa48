-- The tier types of products that have not been deleted.
SELECT DISTINCT tier_type: record.product.tierType FROM raw_products WHERE record.product IS NOT NULL
