-- Settled lines on invoices that began in December 2024.
-- uses: dated_ledger
SELECT region, realm, line_type, occurred_day, invoice_start_day, invoice_end_day, currency_code,
    country: replace(plan_market, '_', ' '), product_name, internal_name, campaign_name,
    payment_provider, plan_price, tax_country, quantity: count(event_id),
    revenue_amount: sum(revenue)::DOUBLE, vat_tax_amount: sum(tax)::DOUBLE, total: sum(billed)::DOUBLE
FROM dated_ledger
JOIN (
    VALUES ('SUCCESSFUL', 'CHARGE'), ('REFUNDED', 'REFUND'), ('CHARGEBACK', 'CHARGEBACK')
) AS labels(event_type, line_type) USING (event_type)
WHERE invoice_start_day BETWEEN '2024-12-01' AND '2024-12-31'
GROUP BY ALL
