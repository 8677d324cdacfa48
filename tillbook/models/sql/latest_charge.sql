-- The newest non-zero charge of each subscription.
-- uses: payment_events, payment_methods_model
SELECT DISTINCT ON (source_reference)
    source_reference, event_id, payment_method_id, last_charge_created: created,
    last_charge_occurred: occurred, last_charge_result: event_type, last_charge_reason: reason,
    last_payment_provider: e.payment_provider, last_invoice_start: service_start,
    last_invoice_end: service_end,
    last_invoice_amount: billed_minor / if(upper(currency_code) IN ('CLP', 'PYG'), 1, 100),
    card_provider, funding_source
FROM payment_events AS e LEFT JOIN payment_methods_model USING (payment_method_id)
WHERE source_reference IS NOT NULL AND billed_minor <> 0
    AND event_type IN ('CREATED', 'PENDING', 'SUCCESSFUL', 'FAILED', 'RETRYING')
ORDER BY created DESC NULLS LAST, occurred DESC NULLS LAST, transaction_id DESC, transition_index DESC
