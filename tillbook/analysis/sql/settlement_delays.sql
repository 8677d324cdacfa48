-- Each payment's seconds from first pending to first successful.
-- uses: transaction_ledger
SELECT transaction_id, payment_provider, funding_source, seconds: (
    min(epoch_us(occurred)) FILTER (event_type = 'SUCCESSFUL')
        - min(epoch_us(occurred)) FILTER (event_type = 'PENDING')
) / 1e6
FROM transaction_ledger
GROUP BY ALL
HAVING seconds >= 0
