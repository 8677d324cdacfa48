-- The events of fully flattened transactions.
-- uses: flat_transaction_rows, valued_steps
SELECT event_id, original_transaction_id, tenant: coalesce(x_tenant, 'core'),
    home_region: coalesce(x_user_home_market, market, lower(region)), user_id, created, occurred,
    source_type, source_reference, billed_minor, tax_minor, currency_code, tax_rate,
    tax_description: t.amountDetails.amountWithTax.components[component].description, tax_country,
    event_type, provider_reference, payment_method_id, legacy_exporting_source,
    number_of_installments, merchant_account,
    service_start: t.items[item].subscriptionDetails.servicePeriod.startDate,
    service_end: t.items[item].subscriptionDetails.servicePeriod.endDate, next_retry
FROM flat_transaction_rows JOIN valued_steps USING (message_key)
WHERE transition_index = step
