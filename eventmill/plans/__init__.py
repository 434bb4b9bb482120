"""Scheduler entry points that chain jobs into hourly, daily and end-to-end pipelines."""
