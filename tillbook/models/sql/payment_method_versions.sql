-- Every payment-method message as a flat row.
SELECT
    payment_method_id: m.id, tenant, realm: m.realm, user_id: m.userId,
    payment_provider: replace(m.provider, 'PAYMENT_PROVIDER_', ''), payment_method_type: m.type,
    country_code: upper(m.countryCode), provider_agreement_reference: m.providerAgreementReference,
    card_provider: upper(card.cardProvider), card_payment_method: upper(card.cardPaymentMethod),
    card_issuing_bank: upper(card.cardIssuingBank), funding_source: upper(card.fundingSource),
    card_summary: card.cardSummary, card_expiry: strftime(epoch_ms(card.cardExpiry * 1000), '%Y-%m'),
    country_iso: upper(geo.countryIso), subdivision_iso: upper(geo.subdivisionIso),
    city: upper(geo.city), postal_code: geo.postalCode, time_zone: geo.timeZone,
    is_anonymized: geo.isAnonymized,
    status: ['PENDING', 'VALID', 'INVALID', 'EXPIRED', 'CANCELED', 'DELETED', 'TIMED_OUT', 'CREATED'][
        list_position(
            [s IS NOT NULL FOR s IN [
                now.pending, now.valid, now.invalid, now.expired, now.canceled, now.deleted, now.timedOut
            ]] || [true],
            true
        )
    ],
    legacy_payment_method_id: m.legacyPaymentMethodId,
    legacy_exporting_source: m.legacyExportingSource,
    provider_merchant_account: m.providerMerchantAccount,
    provider_user_reference: m.providerUserReference,
    record_created: m.created, record_updated: now.occurred, source_region, broker_offset
FROM (
    SELECT *, record.paymentMethod AS m, m['cardDetails'] AS card, m['geoLocation'] AS geo,
        m['currentState'] AS now
    FROM raw_payment_methods
)
WHERE m.id IS NOT NULL
