"""DuckDB reference queries that the tests use to verify the end-to-end load."""

from eventmill.features.sql import NEWEST_FIRST
from eventmill.gold.sql import USER_TOTALS
from eventmill.ingest.sql import MERGED_SILVER

TOPIC_TO_GOLD_AND_FEATURES = f"""
WITH {MERGED_SILVER},
identified AS (
    SELECT *, (SELECT max(broker_time) FROM topic_messages) AS run_end
    FROM merged WHERE user_id IS NOT NULL
),
metrics AS (
    SELECT {USER_TOTALS}, count(*) FILTER (is_new) AS new_events FROM identified GROUP BY user_id
),
served AS (
    SELECT user_id, event_type AS feature_type, event_time AS feature_time
    FROM identified WHERE event_time BETWEEN run_end - INTERVAL 24 HOUR AND run_end
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {NEWEST_FIRST}) = 1
)
SELECT * FROM metrics LEFT JOIN served USING (user_id)
"""

PUBLISH_INGEST_REFRESH = f"""
WITH silver AS (
    SELECT
        event_id, user_id, event_type, timestamp_ms, ingestion_timestamp,
        CASE WHEN timestamp_ms BETWEEN 0 AND 253402300799999
            THEN make_timestamptz(timestamp_ms * 1000)
        END AS event_time,
        (SELECT max(ingestion_timestamp) FROM silver_events) AS run_end
    FROM silver_events
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND timestamp_ms IS NOT NULL
        AND event_type IN ('click', 'view', 'purchase')
        AND coalesce(list_count(map_values(metadata)) = cardinality(metadata), true)
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY ingestion_timestamp, timestamp_ms, user_id, event_type
    ) = 1
),
metrics AS (SELECT {USER_TOTALS} FROM silver GROUP BY user_id),
served AS (
    SELECT user_id, event_type AS feature_type, event_time AS feature_time
    FROM silver WHERE event_time BETWEEN run_end - INTERVAL 24 HOUR AND run_end
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {NEWEST_FIRST}) = 1
)
SELECT * FROM metrics LEFT JOIN served USING (user_id)
"""

SELF_HEALING_ACCEPTANCE = f"""
WITH {MERGED_SILVER},
seen AS (
    SELECT attempt, merged.*, (SELECT max(broker_time) FROM topic_messages) AS clock
    FROM (VALUES (1), (2), (3)) AS attempts(attempt) LEFT JOIN merged ON attempt > 1 OR NOT is_new
),
counts AS (
    SELECT
        attempt,
        count(is_new) AS min_volume,
        count(*) FILTER (event_time BETWEEN clock - INTERVAL 10 MINUTE AND clock) AS freshness,
        count(is_new) FILTER (user_id IS NULL) AS null_user_id,
        count(*) FILTER (event_type NOT IN ('click', 'view', 'purchase')) AS invalid_event_type
    FROM seen GROUP BY attempt
),
findings AS (
    SELECT *, CASE rule_name
        WHEN 'min_volume' THEN observed > 100 WHEN 'freshness' THEN observed > 0 ELSE observed = 0
    END AS passed
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (attempt)) INTO NAME rule_name VALUE observed)
),
success AS (
    SELECT min(attempt) AS at_attempt
    FROM (SELECT attempt FROM findings GROUP BY attempt HAVING bool_and(passed))
)
SELECT
    attempt, rule_name, observed, if(passed, 'PASSED', 'FAILED') AS outcome,
    (at_attempt IS NULL)::INT AS exit_code
FROM findings, success WHERE attempt <= coalesce(at_attempt, 3)
"""
