"""Data quality checks and profiling for the silver table."""
