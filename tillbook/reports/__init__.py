"""Finance reports on the ledger, the subscriptions and the payment attempt log."""
