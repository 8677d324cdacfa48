-- Exception and user counts of the eight controls, for both runs of the day.
-- uses: duplicate_charge_evidence, duplicate_subscriptions, unbilled_subscriptions
-- uses: renewal_date_anomalies, overbilled_charges, addons_without_base
-- uses: addons_on_terminated_base, partner_addon_partial_refunds
WITH found(control, users) AS (
    SELECT 'duplicate_charge_evidence', list(user_id) FROM duplicate_charge_evidence
    UNION ALL SELECT 'duplicate_subscriptions', list(user_id) FROM duplicate_subscriptions
    UNION ALL SELECT 'unbilled_subscriptions', list(user_id) FROM unbilled_subscriptions
    UNION ALL SELECT 'renewal_date_anomalies', list(user_id) FROM renewal_date_anomalies
    UNION ALL SELECT 'overbilled_charges', list(user_id) FROM overbilled_charges
    UNION ALL SELECT 'addons_without_base', list(user_id) FROM addons_without_base
    UNION ALL SELECT 'addons_on_terminated_base', list(user_id) FROM addons_on_terminated_base
    UNION ALL SELECT 'partner_addon_partial_refunds', list(user_id) FROM partner_addon_partial_refunds
)
SELECT control,
    run_timestamp: unnest([TIMESTAMPTZ '2025-01-15 06:00:00+00', TIMESTAMPTZ '2025-01-15 18:00:00+00']),
    exception_count: coalesce(len(users), 0), user_count: coalesce(len(list_distinct(users)), 0)
FROM found
