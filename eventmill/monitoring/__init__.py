"""Platform monitoring on metric time series: rates, alerts, service levels and anomalies."""
