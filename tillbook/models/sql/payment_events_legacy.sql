-- The distinct events under the older rules.
-- uses: legacy_valued_events
SELECT DISTINCT
    event_id, original_transaction_id, event_type, region, realm, user_id, created, occurred,
    source_type, source_reference, billed_minor, currency_code, tax_minor, tax_description, tax_rate,
    tax_country, provider_reference, reason, refund_source, payment_provider, payment_type,
    payment_method_id, merchant_account, service_start, service_end, next_retry
FROM legacy_valued_events
