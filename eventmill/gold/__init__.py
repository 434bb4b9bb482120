"""Gold tables: counts over time, totals per user and user behaviour."""
