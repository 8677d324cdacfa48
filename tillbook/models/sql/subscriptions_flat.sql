-- Raw subscriptions with their three channels side by side.
-- uses: subscription_messages
SELECT
    global_subscription_id: s.globalSubscriptionId, region, realm: s.realm,
    base_subscription_id: s.baseSubscriptionId, user_id: s.userId, status: s.status,
    start_date: s.startDate, price_plan_id: s.pricePlanId, next_renewal_date: s.nextRenewalDate,
    end_date: s.endDate, cancellation_date: s.cancellationDate, termination_date: s.terminationDate,
    termination_reason: s.terminationReason, termination_code: s.terminationCode,
    started_with_free_trial: s.startedWithFreeTrial, next_retry_date: s.nextRetryDate,
    origin: s.origin, previous_subscription_global_id: s.previousSubscriptionGlobalId,
    payment_method_id: s.paymentMethodId, in_free_trial: s.inFreeTrial,
    subscribed_in_site: s.subscribedInSite, purchase_territory: s.purchaseTerritory,
    direct_verified_home_territory_expiration_date: s.direct.verifiedHomeTerritory.expirationDate,
    direct_verified_home_territory_code: s.direct.verifiedHomeTerritory.code,
    direct_subscription_installment_remaining_instalments:
        s.direct.subscriptionInstallment.remainingInstalments,
    direct_subscription_installment_renewal_cycle_start_date:
        s.direct.subscriptionInstallment.renewalCycleStartDate,
    direct_campaign_id: s.direct.campaignId, direct_campaign_code: s.direct.campaignCode,
    direct_minimum_term_end_date: s.direct.minimumTermEndDate, direct_affiliate: s.direct.affiliate,
    direct_payment_provider: s.direct.paymentProvider,
    direct_subscription_type: s.direct.subscriptionType,
    direct_termination_allowed: s.direct.terminationAllowed,
    direct_affiliate_start_date: s.direct.affiliateStartDate,
    direct_price_plan_change_date: s.direct.pricePlanChangeDate,
    direct_payment_method_id: s.direct.paymentMethodId,
    iap_verified_home_territory_expiration_date: s.iap.verifiedHomeTerritory.expirationDate,
    iap_verified_home_territory_code: s.iap.verifiedHomeTerritory.code,
    iap_campaign_id: s.iap.campaignId, iap_campaign_code: s.iap.campaignCode,
    iap_original_provider_payment_reference: s.iap.originalProviderPaymentReference,
    iap_provider_user_id: s.iap.providerUserId, iap_provider: s.iap.provider,
    iap_iap_subscription_id: s.iap.iapSubscriptionId, iap_pause_date: s.iap.pauseDate,
    iap_pause_code: s.iap.pauseCode, iap_pause_reason: s.iap.pauseReason,
    partner_external_subscription_id: s.partner.externalSubscriptionId,
    partner_external_user_id: s.partner.externalUserId, partner_partner_id: s.partner.partnerId,
    partner_sku: s.partner.sku
FROM subscription_messages
