-- Settled revenue earned day by day, then summed per month.
-- uses: dated_ledger
WITH periods AS (
    SELECT region, currency: upper(currency_code), product_name, invoice_start_day,
        days: greatest(invoice_end_day - invoice_start_day, 1), cents: sum(revenue * 100)::HUGEINT
    FROM dated_ledger
    WHERE event_type IN ('SUCCESSFUL', 'REFUNDED', 'CHARGEBACK') AND price_plan_id IS NOT NULL
    GROUP BY ALL
)
SELECT region, currency, product_name, service_month: strftime(invoice_start_day + day::INT, '%Y-%m'),
    recognized_amount: sum(cents * (day + 1) // days - cents * day // days) / 100
FROM (SELECT *, unnest(range(days)) AS day FROM periods)
GROUP BY ALL
