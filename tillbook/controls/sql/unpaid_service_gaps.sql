-- Lists every day of service, removes the paid ones and joins the rest into runs.
-- uses: subscriptions_model, subscriptions_flat, dated_ledger
WITH served AS (
    SELECT sold.*, first_day: sold.start_date::DATE, end_day: least(termination_date::DATE, DATE '2025-01-15')
    FROM subscriptions_model AS sold JOIN subscriptions_flat USING (global_subscription_id)
    WHERE provider_type = 'Direct' AND plan_price > 0
), unpaid AS (
    SELECT global_subscription_id, first_day + unnest(range(end_day - first_day))::INT AS unpaid_day FROM served
    EXCEPT
    SELECT global_subscription_id, invoice_start_day + unnest(range(invoice_end_day - invoice_start_day))::INT
    FROM dated_ledger
    WHERE event_type = 'SUCCESSFUL'
), runs AS (
    SELECT global_subscription_id, gap_start: min(unpaid_day), gap_end: max(unpaid_day) + 1, gap_days: count(*)::INT
    FROM (
        SELECT *, run: unpaid_day - (row_number() OVER (PARTITION BY global_subscription_id ORDER BY unpaid_day))::INT
        FROM unpaid
    )
    GROUP BY global_subscription_id, run
)
SELECT runs.*,
    gap_kind: if(
        gap_start = first_day, if(gap_end = end_day, 'WHOLE', 'LEADING'), if(gap_end = end_day, 'TRAILING', 'INNER')
    ),
    region, user_id, status, price_plan_id, plan_price, plan_currency
FROM runs JOIN served USING (global_subscription_id)
