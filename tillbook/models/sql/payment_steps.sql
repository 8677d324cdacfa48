-- Each transition as s, with the payment's amount as paid; one empty step if there is none.
-- uses: transaction_messages
SELECT *, s: t.stateTransitions[step + 1], paid: t.amountDetails
FROM (
    SELECT *, unnest(range(greatest(len(t.stateTransitions), 1)))::INT AS step
    FROM transaction_messages
)
