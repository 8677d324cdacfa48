-- Settled revenue, converted line by line at the latest rate of its day.
-- uses: dated_ledger, fx_rates
SELECT region, occurred_month: strftime(occurred, '%Y-%m'), currency: upper(currency_code),
    line_count: count(*), unconverted_count: count(*) - count(exchange_rate),
    revenue_amount: sum(revenue)::DOUBLE,
    revenue_usd: round(coalesce(fsum(revenue / exchange_rate), 0), 2)
FROM dated_ledger
ASOF LEFT JOIN (FROM fx_rates WHERE base_currency = 'USD' AND exchange_rate > 0)
    ON target_currency = upper(currency_code) AND occurred_day >= rate_date
WHERE event_type IN ('SUCCESSFUL', 'REFUNDED', 'CHARGEBACK') AND price_plan_id IS NOT NULL
GROUP BY ALL
