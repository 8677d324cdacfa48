-- Real customers' unrefunded duplicate charges, with the list of those charges.
-- uses: refunded_ledger, test_users
SELECT region, user_id, created_day, invoice_start_day, product_name, plan_price,
    transactions_detail: list_sort(
        list(DISTINCT struct_pack(event_id, provider_reference, plan_market, billed_amount))
    ),
    charge_count: count(DISTINCT event_id)::INT, charged_amount: sum(billed)::DOUBLE,
    refunds_count: count(refunded_transaction_id)::INT, total_refunded: sum(returned)::DOUBLE
FROM refunded_ledger ANTI JOIN test_users USING (user_id)
WHERE event_type = 'SUCCESSFUL' AND user_id IS NOT NULL AND created_day >= '2024-01-01'
GROUP BY ALL
HAVING charge_count > 1 AND total_refunded = 0
