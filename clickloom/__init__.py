"""Clickstream sessionization and bot detection on Apache Spark."""

__version__ = "0.2.0"
