"""Subscription billing analytics and revenue assurance on Apache Spark."""

__version__ = "0.1.0"
