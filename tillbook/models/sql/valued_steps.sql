-- Every transition typed and valued by today's rules.
-- uses: payment_steps
WITH candidates AS (
    SELECT *, [
        ('PENDING', s.pending.providerPaymentReference),
        ('SUCCESSFUL', s.successful.providerPaymentReference),
        ('CANCELLED', s.canceled.reason),
        ('FAILED', coalesce(s.failed.providerPaymentReference, s.failed.reason)),
        ('RETRYING', coalesce(s.retrying.nextRetry::TEXT, s.retrying.reason)),
        ('REFUNDING', s.refunding.source),
        ('REFUNDED', s.refunded.providerRefundReference),
        ('REFUND FAILED', s.refundFailed.reason),
        ('CHARGEBACK', s.chargeback.providerChargebackReference),
        ('TIMED OUT', s.timedOut.emptyObject),
        ('REVOKED', s.revoked.reason),
        ('CHARGEBACK REJECTED', s.chargebackRejected.providerChargebackReference),
        ('CORRECTED', coalesce(s.corrected.providerPaymentReference, s.corrected.providerRefundReference)),
        ('CREATED', '')
    ] AS states, [r FOR r IN [
        {sign: s.refunding.source, own: s.refunding.amountDetails.amountWithTax},
        {sign: s.refunded.providerRefundReference, own: s.refunded.amountDetails.amountWithTax},
        {sign: s.chargeback.providerChargebackReference, own: s.chargeback.amountDetails.amountWithTax}
    ] IF r.sign IS NOT NULL][1] AS reversal,
    s.refunding.providerRefundReference AS requested,
    s.refunded.providerRefundReference AS returned,
    s.chargeback.providerChargebackReference AS disputed
    FROM payment_steps
)
SELECT
    message_key, transaction_id: t.id, transition_index: step,
    event_id: if(returned IS NULL, coalesce(disputed, t.id), s.refunded.refundReference),
    original_transaction_id: if(coalesce(requested, returned, disputed) IS NULL, NULL, t.id),
    event_type: [state[1] FOR state IN states IF state[2] IS NOT NULL][1],
    realm: t.realm, x_tenant: headers.x_tenant, x_user_home_market: headers.x_user_home_market,
    region, user_id: t.userId, created: t.created, occurred: s.occurred,
    source_type: t.source.type, source_reference: t.source.reference,
    billed_minor: if(reversal IS NULL, 1, -1) * coalesce(
        reversal.own.minorAmountInclTax, paid.amountWithTax.minorAmountInclTax,
        paid.simpleAmount.minorAmount
    ),
    tax_minor: if(
        reversal IS NULL,
        coalesce(paid.amountWithTax.taxMinorAmount, 0),
        -coalesce(reversal.own.taxMinorAmount, paid.amountWithTax.taxMinorAmount)
    ),
    currency_code: paid.currencyCode, tax_rate: paid.amountWithTax.taxRateMinorUnits / 10000,
    tax_description: paid.amountWithTax.components[1].description,
    tax_country: upper(paid.amountWithTax.taxationCountryCode),
    provider_reference: coalesce(
        states[1][2], states[2][2], s.failed.providerPaymentReference, requested, returned, disputed,
        states[12][2], states[13][2]
    ),
    reason: coalesce(
        s.canceled.reason, s.failed.reason, s.retrying.reason, s.refundFailed.reason,
        s.revoked.reason, s.chargebackRejected.reason, s.timedOut.emptyObject
    ),
    refund_source: if(
        requested IS NULL, if(returned IS NULL, NULL, s.refunded.source), s.refunding.source
    ),
    payment_provider: replace(t.provider, 'PAYMENT_PROVIDER_', ''),
    payment_type: replace(t.type, 'PAYMENT_TRANSACTION_TYPE_', ''),
    payment_method_id: t.paymentMethodId, legacy_exporting_source: t.legacyExportingSource,
    number_of_installments: t.installmentDetails.numberOfInstallments,
    merchant_account: t.merchantAccount,
    service_start: t.items[1].subscriptionDetails.servicePeriod.startDate,
    service_end: t.items[1].subscriptionDetails.servicePeriod.endDate,
    next_retry: s.retrying.nextRetry
FROM candidates
