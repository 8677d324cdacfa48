"""Parsers for external feeds: app-store CSV reports and exchange rates."""
