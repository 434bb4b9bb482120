"""DuckDB reference SQL for the exact model inputs, used by the tests to validate the queries."""

from eventmill.features.sql import POINT_IN_TIME_FEATURES
from eventmill.gold.sql import GOLD_USER_METRICS

LABELLED_REQUESTS = f"""
SELECT
    request_id, event_type, converted,
    found.request_time > max(found.request_time) OVER () - INTERVAL 96 HOUR AS scored
FROM ({POINT_IN_TIME_FEATURES}) AS found JOIN feature_requests USING (request_id)
WHERE found.request_time IS NOT NULL
"""

USER_SEGMENT_FEATURES = f"""
SELECT * EXCLUDE (last_active),
    greatest(0, least(720, (
        (SELECT epoch_us(max(ingestion_timestamp)) FROM silver_events) - epoch_us(last_active)
    ) // 3600000000)) AS idle_hours
FROM ({GOLD_USER_METRICS}) WHERE user_id IS NOT NULL
"""
