-- The ledger lines of the events under both rule sets, with amounts as exact decimals.
-- uses: payment_events, legacy_valued_events, subscriptions_model, payment_methods_model
WITH joined AS (
    SELECT e.*, s.* EXCLUDE (region, realm, user_id), payment_method_type, card_provider,
        funding_source, unit: (0.1 ** coalesce(currency_decimal_points, 0))::DECIMAL(9, 8)
    FROM (
        SELECT *, 'current' AS rules FROM payment_events
        UNION ALL SELECT *, 'legacy' FROM legacy_valued_events
    ) AS e
    LEFT JOIN subscriptions_model AS s ON global_subscription_id = source_reference
    LEFT JOIN payment_methods_model USING (payment_method_id)
)
SELECT *,
    invoice_start: coalesce(service_start, created),
    invoice_end: coalesce(service_end, (created::DATE + CASE payment_period
        WHEN 'DAY' THEN to_days(1)
        WHEN 'WEEK' THEN to_weeks(1)
        WHEN 'MONTH' THEN to_months(period_frequency)
        WHEN 'YEAR' THEN to_years(1)
    END)::TIMESTAMPTZ),
    is_post_launch: nullif(occurred >= (CASE region
        WHEN 'AMER' THEN '2023-05-23'
        WHEN 'LATAM' THEN '2024-02-27'
        WHEN 'EMEA' THEN if(launch_wave IS NULL, '2024-05-20 23:00:00', '2024-06-11')
        WHEN 'APAC' THEN '2024-11-18'
    END)::TIMESTAMPTZ, false),
    billed: round(coalesce(billed_minor, 0) * unit, 2),
    tax: round(coalesce(tax_minor, 0) * unit, 2),
    revenue: round((coalesce(billed_minor, 0) - coalesce(tax_minor, 0)) * unit, 2),
    billed_amount: billed::DOUBLE, tax_amount: tax::DOUBLE, revenue_amount: revenue::DOUBLE
FROM joined
