-- One row per delivered message, item, tax component, transition and the transition's components.
WITH by_item AS (
    SELECT *, t: record.transaction, item: unnest(range(greatest(len(t['items']), 1))) + 1
    FROM raw_transactions WHERE record.transaction IS NOT NULL
), by_component AS (
    SELECT *, component: unnest(range(greatest(len(t.amountDetails.amountWithTax.components), 1))) + 1
    FROM by_item
), by_step AS (
    SELECT *, step: unnest(range(greatest(len(t.stateTransitions), 1))) FROM by_component
)
SELECT *, unnest(range(
    greatest(len(s.refunding.amountDetails.amountWithTax.components), 1)
        * greatest(len(s.refunded.amountDetails.amountWithTax.components), 1)
        * greatest(len(s.chargeback.amountDetails.amountWithTax.components), 1)
)) AS repetition
FROM (SELECT *, s: t.stateTransitions[step + 1] FROM by_step)
