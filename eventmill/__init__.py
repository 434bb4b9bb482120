"""Spark jobs for a user-event lakehouse: ingest, aggregate, validate, serve, monitor, maintain."""

__version__ = "0.1.0"
