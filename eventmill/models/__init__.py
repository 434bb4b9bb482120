"""Spark ML models trained on the platform's features and metrics."""
