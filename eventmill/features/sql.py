"""DuckDB SQL reference implementations of the feature queries, used by tests to verify results."""

SNAPSHOT_COLUMNS = "user_id, event_type, timestamp_ms, event_time, ingestion_timestamp"

NEWEST_FIRST = """
    event_time DESC, ingestion_timestamp DESC, event_id DESC NULLS LAST,
    event_type DESC NULLS LAST, timestamp_ms DESC NULLS LAST"""

LATEST_FEATURES_REBUILD = f"""
SELECT {SNAPSHOT_COLUMNS} FROM silver_events
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {NEWEST_FIRST}) = 1
"""

MATERIALIZE_FEATURES_INCREMENTAL = f"""
WITH candidates AS (
    SELECT {SNAPSHOT_COLUMNS}
    FROM (SELECT *, max(ingestion_timestamp) OVER () AS run_end FROM silver_events)
    WHERE user_id IS NOT NULL AND event_time BETWEEN run_end - INTERVAL 12 HOUR AND run_end
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {NEWEST_FIRST}) = 1
),
changes AS (
    SELECT fresh.*, if(served.user_id IS NULL, 'inserted', 'updated') AS change_kind
    FROM candidates AS fresh LEFT JOIN online_features AS served ON fresh.user_id = served.user_id
    WHERE served.user_id IS NULL
        OR (fresh.event_time, fresh.ingestion_timestamp)
            > (served.event_time, served.ingestion_timestamp)
)
SELECT * FROM changes
UNION ALL
SELECT {SNAPSHOT_COLUMNS}, 'kept' FROM online_features ANTI JOIN changes USING (user_id)
"""

ONLINE_FEATURE_LOOKUP = """
WITH found AS (
    SELECT *,
        CASE WHEN event_time IS NULL THEN 'not_found'
            WHEN event_time < max(request_time) OVER () - INTERVAL 24 HOUR THEN 'expired'
            ELSE 'present'
        END AS lookup_status
    FROM feature_requests LEFT JOIN online_features USING (user_id)
)
SELECT
    request_id, user_id, lookup_status,
    if(lookup_status = 'present', event_type, NULL) AS event_type,
    if(lookup_status = 'present', timestamp_ms, NULL) AS timestamp_ms,
    event_time
FROM found
"""

POINT_IN_TIME_FEATURES = f"""
SELECT request_id, request.user_id, request_time, event_type, timestamp_ms, event_time
FROM feature_requests AS request
LEFT JOIN silver_events AS event
    ON event.user_id = request.user_id
    AND event_time BETWEEN request_time - INTERVAL 24 HOUR AND request_time
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {NEWEST_FIRST}) = 1
"""

POINT_IN_TIME_USER_METRICS = """
WITH known AS (
    SELECT
        request_id, event_id, event_time,
        event_type = 'purchase' AS purchase,
        epoch_us(request_time) - epoch_us(event_time) <= 86400000000 AS recent
    FROM feature_requests AS request
    LEFT JOIN silver_events AS event
        ON event.user_id = request.user_id
        AND event_time <= request_time AND ingestion_timestamp <= request_time
)
SELECT
    request_id,
    count(event_id) AS total_events,
    count(*) FILTER (purchase) AS total_purchases,
    max(event_time) AS last_active,
    count(event_id) FILTER (recent) AS events_24h,
    count(*) FILTER (purchase AND recent) AS purchases_24h
FROM known GROUP BY request_id
"""

FEATURE_LATE_ARRIVAL_AUDIT = """
WITH judged AS (
    SELECT
        user_id,
        epoch_us(ingestion_timestamp) - epoch_us(date_trunc('hour', event_time) + INTERVAL 1 HOUR)
            AS overdue,
        event_time = max(event_time) OVER (PARTITION BY user_id) AS newest
    FROM silver_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    user_id,
    count(*) AS total_rows,
    count(*) FILTER (overdue > 0) AS missed_rows,
    ceil(max(overdue) / 3600000000)::BIGINT AS lookback_hours,
    bool_and(overdue > 0) FILTER (newest) AS newest_missed
FROM judged GROUP BY user_id HAVING missed_rows > 0
"""

ONLINE_OFFLINE_FEATURE_SKEW = f"""
SELECT
    user_id, online.event_time AS online_time, offline.event_time AS offline_time,
    CASE WHEN online_time IS NULL THEN 'offline_only'
        WHEN offline_time IS NULL THEN 'online_only'
        WHEN online_time < offline_time THEN 'stale'
        WHEN online_time > offline_time THEN 'ahead'
        WHEN online.event_type IS NOT DISTINCT FROM offline.event_type
            AND online.timestamp_ms IS NOT DISTINCT FROM offline.timestamp_ms THEN 'match'
        ELSE 'conflict'
    END AS skew
FROM online_features AS online FULL JOIN ({LATEST_FEATURES_REBUILD}) AS offline USING (user_id)
"""

FEATURE_TTL_COVERAGE = """
WITH ages AS (
    SELECT
        request_time::DATE AS request_date,
        epoch_us(request_time) - epoch_us(event_time) AS age,
        unnest([1, 6, 24, 72, 168]) AS ttl_hours
    FROM feature_requests AS request
    ASOF LEFT JOIN silver_events AS event
        ON event.user_id = request.user_id AND event_time <= request_time
    WHERE request_time IS NOT NULL
)
SELECT
    request_date, ttl_hours,
    count(*) AS requests,
    count(*) FILTER (age <= ttl_hours * 3600000000) AS served,
    served / requests AS served_share
FROM ages GROUP BY request_date, ttl_hours
"""

FEATURE_DRIFT_DAILY = """
WITH classed AS (
    SELECT
        metadata['source'] AS source, ingestion_timestamp::DATE AS ingest_date,
        if(event_type IN ('click', 'view', 'purchase'), event_type, 'other') AS own_class,
        unnest(['click', 'view', 'purchase', 'other']) AS class
    FROM silver_events
),
shares AS (
    SELECT
        source, ingest_date, count(*) AS row_count,
        (sum(count(*)) OVER week_before)::BIGINT AS baseline_rows,
        0.5 / least(row_count, baseline_rows) AS lowest,
        greatest(count(*) FILTER (own_class = class) / row_count, lowest) AS today,
        greatest(sum(count(*) FILTER (own_class = class)) OVER week_before / baseline_rows, lowest)
            AS usual
    FROM classed GROUP BY source, ingest_date, class
    WINDOW week_before AS (
        PARTITION BY source, class ORDER BY ingest_date
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT
    source, ingest_date, row_count, baseline_rows,
    if(baseline_rows > 0, sum((today - usual) * ln(today / usual)), NULL) AS drift,
    coalesce(drift > 0.2 + 16.27 * (1 / row_count + 1 / baseline_rows), false) AS drifted
FROM shares GROUP BY source, ingest_date, row_count, baseline_rows
"""
