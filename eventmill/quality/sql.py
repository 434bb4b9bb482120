"""DuckDB reference queries that the tests use to verify the data quality queries."""

INVALID_TYPE = "event_type NOT IN ('click', 'view', 'purchase')"

VIOLATION_COUNTS = f"""
counts AS (
    SELECT
        count(*) AS total_rows,
        count(*) FILTER (user_id IS NULL) AS null_users,
        count(*) FILTER ({INVALID_TYPE}) AS invalid_types,
        count(*) FILTER (user_id IS NULL OR {INVALID_TYPE}) AS bad_rows
    FROM silver_events
)"""

QUALITY_GATE = f"""
WITH {VIOLATION_COUNTS}
SELECT
    'null_user_id' AS rule_name, 'critical' AS severity, null_users AS violations, total_rows,
    if(null_users > 0, 'block', 'pass') AS verdict, null_users = 0 AS gate_open
FROM counts
UNION ALL
SELECT
    'invalid_event_type', 'warning', invalid_types, total_rows,
    if(invalid_types > 0, 'warn', 'pass'), null_users = 0
FROM counts
"""

QUALITY_GATE_STRICT = f"""
WITH {VIOLATION_COUNTS}
SELECT *,
    CASE WHEN null_users > 0 THEN 'null_user_id'
        WHEN invalid_types > 0 THEN 'invalid_event_type'
    END AS failure,
    if(failure IS NULL, 'PASSED', 'FAILED') AS outcome
FROM counts
"""

VOLUME_AND_FRESHNESS_CHECKS = """
WITH events AS (
    SELECT metadata['source'] AS source, event_time, max(ingestion_timestamp) OVER () AS as_of
    FROM silver_events
)
SELECT
    if(grouping(source) = 1, 'table', 'source') AS check_scope, source,
    count(*) AS row_count,
    max(event_time) FILTER (event_time <= as_of) AS newest_event,
    row_count > 100 AS volume_ok,
    coalesce(newest_event >= max(as_of) - INTERVAL 10 MINUTE, false) AS fresh_ok,
    volume_ok AND fresh_ok AS passed
FROM events GROUP BY ROLLUP (source)
"""

QUALITY_TREND_BY_SOURCE = f"""
SELECT
    ingestion_timestamp::DATE AS ingest_date, metadata['source'] AS source,
    count(*) AS total_rows,
    count(*) - count(event_id) AS null_ids,
    count(*) - count(user_id) AS null_users,
    count(*) - count(event_type) AS null_types,
    count(*) - count(event_time) AS null_times,
    count(*) FILTER ({INVALID_TYPE}) AS invalid_types,
    CASE WHEN null_users > 0 THEN 'block' WHEN invalid_types > 0 THEN 'warn' ELSE 'pass' END
        AS verdict
FROM silver_events GROUP BY 1, 2
"""

METADATA_KEY_PROFILE = """
WITH entries AS (
    SELECT
        metadata['source'] AS source, ingestion_timestamp,
        unnest(map_keys(metadata)) AS metadata_key, unnest(map_values(metadata)) AS value
    FROM silver_events
)
SELECT
    source, metadata_key,
    count(*) AS row_count,
    count(*) - count(value) AS null_values,
    count(DISTINCT value) AS distinct_values,
    first(value ORDER BY uses DESC, value) AS top_value,
    max(length(value))::INT AS max_length,
    min(ingestion_timestamp) AS first_seen
FROM (SELECT *, count(value) OVER (PARTITION BY source, metadata_key, value) AS uses FROM entries)
GROUP BY source, metadata_key
"""

HEAVY_HITTER_USERS = """
SELECT user_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM silver_events WHERE user_id IS NOT NULL GROUP BY user_id
QUALIFY estimated_rows * 100 >= total_rows
"""

INGEST_DELAY_BY_HOUR = """
WITH delays AS (
    SELECT
        date_trunc('hour', ingestion_timestamp) AS hour_start,
        epoch_us(ingestion_timestamp) // 1000 - epoch_us(event_time) // 1000 AS delay
    FROM silver_events WHERE event_time IS NOT NULL
),
hours AS (
    SELECT
        hour_start,
        count(*) AS row_count,
        count(*) FILTER (delay < 0) AS ahead_rows,
        count(*) FILTER (delay >= 0 AND delay < 2000) AS within_target,
        count(*) FILTER (delay > 600000) AS beyond_watermark,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS ascending
    FROM delays GROUP BY hour_start
)
SELECT * EXCLUDE (ascending),
    ascending[(len(ascending) * 50 + 99) // 100] AS p50_ms,
    ascending[(len(ascending) * 95 + 99) // 100] AS p95_ms,
    ascending[-1] AS max_ms
FROM hours
"""

SENDER_CLOCK_AUDIT = """
WITH judged AS (
    SELECT
        metadata['source'] AS source, ingestion_timestamp,
        floor(epoch(ingestion_timestamp)) - 30 * 86400 AS earliest, earliest + 60 * 86400 AS latest,
        CASE WHEN timestamp_ms IS NULL THEN 'missing'
            WHEN timestamp_ms / 1e3 BETWEEN earliest AND latest THEN NULL
            WHEN timestamp_ms BETWEEN earliest AND latest THEN 'seconds'
            WHEN timestamp_ms / 1e6 BETWEEN earliest AND latest THEN 'microseconds'
            WHEN timestamp_ms / 1e9 BETWEEN earliest AND latest THEN 'nanoseconds'
            ELSE 'implausible'
        END AS fault
    FROM silver_events
)
SELECT
    source, fault, count(*) AS row_count,
    min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM judged WHERE fault IS NOT NULL GROUP BY source, fault
"""

REPAIR_SILVER_TABLE = """
SELECT event_id, user_id, event_type, timestamp_ms, event_time, ingestion_timestamp, CASE
    WHEN event_id IS NULL THEN 'null_event_id'
    WHEN user_id IS NULL THEN 'null_user_id'
    WHEN row_number() OVER writes > 1 THEN 'duplicate'
    ELSE 'kept'
END AS disposition
FROM silver_events
WINDOW writes AS (
    PARTITION BY event_id, user_id IS NULL
    ORDER BY
        ingestion_timestamp, timestamp_ms NULLS FIRST, user_id, event_type NULLS FIRST,
        event_time NULLS FIRST
)
"""
