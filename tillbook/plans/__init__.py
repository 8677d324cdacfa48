"""Batch jobs that orchestrate models, controls and reports and write their results."""
