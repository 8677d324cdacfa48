-- The attempt log as flat rows.
SELECT user_id, updated_at, t: unpacked_value.transaction,
    service_start: t['items'][1].subscriptionDetails.servicePeriod.startDate,
    service_end: t['items'][1].subscriptionDetails.servicePeriod.endDate,
    is_soft: unpacked_value.failedRetryably.state.reason IS NOT NULL,
    failure_reason: coalesce(
        unpacked_value.failedRetryably.state.reason, unpacked_value.failedTerminally.state.reason,
        unpacked_value.exhaustedRetries.state.reason
    )
FROM payment_attempts
