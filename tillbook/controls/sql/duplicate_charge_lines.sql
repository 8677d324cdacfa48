-- The evidence of duplicate charges, one charge per row.
-- uses: duplicate_charge_evidence
SELECT region, user_id, created_day, invoice_start_day, product_name, plan_price,
    unnest(transactions_detail, recursive := true), charge_count: charge_count::BIGINT, charged_amount,
    refunds_count: refunds_count::BIGINT, total_refunded
FROM duplicate_charge_evidence
