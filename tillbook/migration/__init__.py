"""Reconciliation of migrations from legacy billing systems."""
