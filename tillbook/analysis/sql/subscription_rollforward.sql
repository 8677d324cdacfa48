-- Judges every subscription anew in every month of its group.
-- uses: subscriptions_model, subscriptions_flat
WITH counted AS (
    SELECT sold.region, provider_type, plan_currency,
        started: date_trunc('month', sold.start_date)::DATE,
        ended: coalesce(date_trunc('month', termination_date)::DATE, DATE 'infinity'),
        switched_in: sold.previous_subscription_global_id IS NOT NULL,
        switched_out: coalesce(
            global_subscription_id IN (SELECT previous_subscription_global_id FROM subscriptions_model), false
        ),
        thousandths: round(plan_price * 1000)::BIGINT
            * CASE payment_period WHEN 'DAY' THEN 365 WHEN 'WEEK' THEN 52 WHEN 'MONTH' THEN 12 WHEN 'YEAR' THEN 1 END,
        cents: sign(thousandths) * ((abs(thousandths) // greatest(period_frequency, 1) + 5) // 10)
    FROM subscriptions_model AS sold JOIN subscriptions_flat USING (global_subscription_id)
    WHERE sold.start_date IS NOT NULL AND (termination_date IS NULL OR termination_date >= sold.start_date)
), months AS (
    SELECT *, unnest(generate_series(first_month, DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS shown
    FROM (SELECT *, first_month: min(started) OVER (PARTITION BY region, provider_type, plan_currency) FROM counted)
)
SELECT region, provider_type, plan_currency, report_month: strftime(shown, '%Y-%m'),
    opening_count: count(*) FILTER (started < shown AND ended >= shown),
    new_count: count(*) FILTER (started = shown AND NOT switched_in),
    switched_in_count: count(*) FILTER (started = shown AND switched_in),
    switched_out_count: count(*) FILTER (ended = shown AND switched_out),
    lost_count: count(*) FILTER (ended = shown AND NOT switched_out),
    closing_count: count(*) FILTER (started <= shown AND ended > shown),
    closing_annual_value: coalesce(sum(cents) FILTER (started <= shown AND ended > shown), 0)::BIGINT / 100
FROM months
GROUP BY region, provider_type, plan_currency, shown
