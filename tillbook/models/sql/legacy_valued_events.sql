-- Every event valued by the older rules, before equal rows are merged.
-- uses: payment_events, payment_steps
WITH valued AS (
    SELECT transaction_id: t.id, transition_index: step, paid,
        is_refund: s.refunded.providerRefundReference IS NOT NULL,
        is_reversal: is_refund OR s.chargeback.providerChargebackReference IS NOT NULL,
        own: if(is_refund, s.refunded.amountDetails, if(is_reversal, s.chargeback.amountDetails, NULL))
    FROM payment_steps
)
SELECT e.* REPLACE (
    if(event_type = 'CREATED', 'UNKNOWN', event_type) AS event_type,
    if(
        is_reversal,
        -coalesce(own.amountWithTax.minorAmountInclTax, paid.amountWithTax.minorAmountInclTax),
        coalesce(paid.amountWithTax.minorAmountInclTax, paid.simpleAmount.minorAmount)
    ) AS billed_minor,
    if(is_reversal, -1, 1)
        * coalesce(own.amountWithTax.taxMinorAmount, paid.amountWithTax.taxMinorAmount, 0) AS tax_minor,
    coalesce(own.currencyCode, currency_code) AS currency_code,
    coalesce(own.amountWithTax.components[1].description, tax_description) AS tax_description,
    coalesce(
        own.amountWithTax.taxRateMinorUnits / if(is_refund, 100, 10000),
        paid.amountWithTax.taxRateMinorUnits / 100
    ) AS tax_rate,
    coalesce(
        upper(own.amountWithTax.taxationCountryCode), if(is_reversal AND NOT is_refund, NULL, tax_country)
    ) AS tax_country
)
FROM payment_events AS e JOIN valued USING (transaction_id, transition_index)
