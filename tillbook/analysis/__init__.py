"""Analyses beyond the standard reports: currency conversion, data quality, lineage, estimates."""
