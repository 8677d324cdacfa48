-- The distinct events with every amount as it was sent.
-- uses: payment_events, payment_steps
WITH sent AS (
    SELECT transaction_id: t.id, transition_index: step, paid, asked: s.refunding.amountDetails,
        given: s.refunded.amountDetails, taken: s.chargeback.amountDetails
    FROM payment_steps
)
SELECT DISTINCT
    event_id, original_transaction_id, event_type, region, realm, user_id, created, occurred,
    source_type, source_reference, currency_code, tax_rate, tax_description,
    tax_rate_minor_units: paid.amountWithTax.taxRateMinorUnits,
    taxation_country_code: paid.amountWithTax.taxationCountryCode,
    tax_document_reference: paid.amountWithTax.taxDocumentReference,
    original_simple_minor: paid.simpleAmount.minorAmount,
    original_simple_country: paid.simpleAmount.taxationCountryCode,
    original_gross_minor: paid.amountWithTax.minorAmountInclTax,
    original_tax_minor: paid.amountWithTax.taxMinorAmount,
    refunding_simple_minor: asked.simpleAmount.minorAmount,
    refunding_simple_country: asked.simpleAmount.taxationCountryCode,
    refunding_gross_minor: asked.amountWithTax.minorAmountInclTax,
    refunding_tax_minor: asked.amountWithTax.taxMinorAmount,
    refunded_simple_minor: given.simpleAmount.minorAmount,
    refunded_simple_country: given.simpleAmount.taxationCountryCode,
    refunded_gross_minor: given.amountWithTax.minorAmountInclTax,
    refunded_tax_minor: given.amountWithTax.taxMinorAmount,
    chargeback_simple_minor: taken.simpleAmount.minorAmount,
    chargeback_simple_country: taken.simpleAmount.taxationCountryCode,
    chargeback_gross_minor: taken.amountWithTax.minorAmountInclTax,
    chargeback_tax_minor: taken.amountWithTax.taxMinorAmount,
    provider_reference, reason, refund_source, payment_provider, payment_type, payment_method_id,
    merchant_account, service_start, service_end, next_retry
FROM payment_events JOIN sent USING (transaction_id, transition_index)
