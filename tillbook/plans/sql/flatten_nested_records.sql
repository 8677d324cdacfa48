-- The attempt log with one row per item and transition.
SELECT user_id, updated_at, unpacked_value_transaction_id: v.transaction.id,
    unpacked_value_transaction_invoiceId: v.transaction.invoiceId,
    unpacked_value_transaction_created: v.transaction.created,
    service_start: item.subscriptionDetails.servicePeriod.startDate,
    service_end: item.subscriptionDetails.servicePeriod.endDate,
    unpacked_value_transaction_currentState_occurred: v.transaction.currentState.occurred,
    unpacked_value_transaction_stateTransitions_occurred: step.occurred,
    unpacked_value_failedRetryably_state_reason: v.failedRetryably.state.reason,
    unpacked_value_exhaustedRetries_state_reason: v.exhaustedRetries.state.reason,
    unpacked_value_failedTerminally_state_reason: v.failedTerminally.state.reason
FROM (SELECT user_id, updated_at, unpacked_value AS v FROM payment_attempts)
LEFT JOIN (SELECT unnest(v.transaction.items) AS item) ON true
LEFT JOIN (SELECT unnest(v.transaction.stateTransitions) AS step) ON true
