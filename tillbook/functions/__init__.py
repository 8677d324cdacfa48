"""Column-level helpers for UTC timestamps, exact monetary arithmetic, strings and SQL expressions."""
