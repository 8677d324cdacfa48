"""Data sources and sinks: raw schemas, regional tables and stored tables."""
