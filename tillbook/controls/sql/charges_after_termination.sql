-- The open balance of each payment for a period that began after its subscription's end.
-- uses: subscriptions_model, subscriptions_flat
WITH messages AS (
    SELECT DISTINCT ON (billing_run, message_key) *
    FROM (
        SELECT 'REGULAR' AS billing_run, message_key, source_region, t: record.transaction FROM raw_transactions
        UNION ALL
        SELECT 'CATCHUP', message_key, source_region, record.transaction FROM raw_catchup_transactions
    )
), steps AS (
    SELECT *, unnest(t.stateTransitions) AS s, generate_subscripts(t.stateTransitions, 1) AS step FROM messages
), lines AS (
    SELECT billing_run, message_key, source_region, t, s, step, global_subscription_id, termination_date,
        sold.price_plan_id, product_name, payment_period, period_frequency,
        unit: (0.1 ** coalesce(currency_decimal_points, 0))::DECIMAL(9, 8),
        gross: coalesce(t.amountDetails.amountWithTax.minorAmountInclTax, t.amountDetails.simpleAmount.minorAmount, 0),
        served: t.items[1].subscriptionDetails.servicePeriod,
        billed: round(unit * CASE
            WHEN s.refunding.source IS NOT NULL
                THEN -coalesce(s.refunding.amountDetails.amountWithTax.minorAmountInclTax, gross)
            WHEN s.refunded.providerRefundReference IS NOT NULL
                THEN -coalesce(s.refunded.amountDetails.amountWithTax.minorAmountInclTax, gross)
            WHEN s.chargeback.providerChargebackReference IS NOT NULL
                THEN -coalesce(s.chargeback.amountDetails.amountWithTax.minorAmountInclTax, gross)
            ELSE gross
        END, 2)
    FROM steps
    JOIN subscriptions_model AS sold ON global_subscription_id = t.source.reference
    JOIN subscriptions_flat USING (global_subscription_id)
    WHERE sold.status = 'TERMINATED'
), returned AS (
    SELECT billing_run, message_key, total: sum(billed)
    FROM lines
    WHERE coalesce(
        s.pending.providerPaymentReference, s.successful.providerPaymentReference, s.canceled.reason,
        s.failed.providerPaymentReference, s.failed.reason, s.retrying.nextRetry::TEXT, s.retrying.reason,
        s.refunding.source
    ) IS NULL AND (
        s.refunded.providerRefundReference IS NOT NULL
        OR s.refundFailed.reason IS NULL AND s.chargeback.providerChargebackReference IS NOT NULL
    )
    GROUP BY billing_run, message_key
), charges AS (
    SELECT DISTINCT ON (billing_run, message_key) *
    FROM lines
    WHERE s.pending.providerPaymentReference IS NULL AND s.successful.providerPaymentReference IS NOT NULL
    ORDER BY step
)
SELECT billing_run, transaction_id: message_key, region: source_region, user_id: t.userId,
    global_subscription_id, termination_date, invoice_start: coalesce(served.startDate, t.created),
    invoice_end: coalesce(served.endDate, (t.created::DATE + CASE payment_period
        WHEN 'DAY' THEN to_days(1)
        WHEN 'WEEK' THEN to_weeks(1)
        WHEN 'MONTH' THEN to_months(period_frequency)
        WHEN 'YEAR' THEN to_years(1)
    END)::TIMESTAMPTZ),
    occurred: s.occurred, provider_reference: s.successful.providerPaymentReference,
    merchant_account: t.merchantAccount, payment_provider: replace(t.provider, 'PAYMENT_PROVIDER_', ''),
    price_plan_id, product_name, currency_code: t.amountDetails.currencyCode, billed_amount: billed::DOUBLE,
    total_refunded: coalesce(total, 0)::DOUBLE, refund_amount: (-(billed + coalesce(total, 0)))::DOUBLE
FROM charges LEFT JOIN returned USING (billing_run, message_key)
WHERE termination_date < invoice_start AND refund_amount < 0
