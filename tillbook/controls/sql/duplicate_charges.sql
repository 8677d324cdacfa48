-- Several charges for one product and service day with nothing returned.
-- uses: refunded_ledger
SELECT region, user_id, source_type, created_day, service_start_day: service_start::DATE,
    product_type, product_name, plan_price, charge_count: count(DISTINCT event_id),
    charged_minor: sum(coalesce(billed_minor, 0))::BIGINT,
    refunds_count: count(refunded_transaction_id), refunded_minor: sum(returned_minor)::BIGINT
FROM refunded_ledger
WHERE event_type = 'SUCCESSFUL' AND user_id IS NOT NULL AND created_day >= '2024-01-01'
GROUP BY ALL
HAVING charge_count > 1 AND refunded_minor = 0
