"""The finance models: plans, users, payment methods, subscriptions, events and the ledger."""
