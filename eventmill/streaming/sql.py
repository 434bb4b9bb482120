"""DuckDB reference SQL that the tests use to verify the streaming queries' final output.

Watermarked counts have only lower and upper bounds, because which late rows are dropped depends
on micro-batch boundaries.
"""

from eventmill.features.sql import SNAPSHOT_COLUMNS
from eventmill.gold.sql import MINUTE_TOTALS, SESSIONS_OF_USER_EVENTS, USER_TOTALS
from eventmill.ingest.sql import BOTH_TOPICS, DECODED_MESSAGES, HIGH_WATERMARKS
from eventmill.monitoring.sql import ALERT_STATES
from eventmill.quality.sql import INVALID_TYPE

STREAM_SILVER_INGEST = f"""
WITH {DECODED_MESSAGES}
SELECT
    event_id, user_id, event_type, timestamp_ms, event_time, ingestion_timestamp,
    coalesce(cardinality(metadata), 0)::INT AS metadata_size, metadata['source'] AS source
FROM first_arrivals
"""

STREAM_BRONZE_LANDING = f"""
WITH {BOTH_TOPICS}
SELECT
    topic, partition_id, msg_offset, broker_time, broker_time::DATE AS ingest_date,
    octet_length(payload)::INT AS payload_bytes, sha256(payload) AS payload_sha256
FROM topics
"""

STREAM_GOLD_LATE_CORRECTIONS = f"""
WITH {DECODED_MESSAGES}
SELECT {MINUTE_TOTALS} FROM first_arrivals WHERE event_time IS NOT NULL GROUP BY ALL
"""

STREAM_USER_METRICS = f"""
WITH {DECODED_MESSAGES}
SELECT {USER_TOTALS} FROM first_arrivals GROUP BY ALL
"""

STREAM_ONLINE_FEATURES = f"""
WITH {DECODED_MESSAGES}
SELECT {SNAPSHOT_COLUMNS}
FROM (SELECT * FROM online_features UNION ALL BY NAME SELECT * FROM decoded)
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY
        event_time DESC, ingestion_timestamp DESC,
        event_type DESC NULLS LAST, timestamp_ms DESC NULLS LAST
) = 1
"""

STREAM_LATE_EVENT_LOG = f"""
WITH {HIGH_WATERMARKS}
SELECT
    partition_id, msg_offset, event_id, event_type, event_time, window_end,
    high_mark - INTERVAL 10 MINUTE AS watermark_time
FROM marked WHERE window_end <= watermark_time
"""

STREAM_QUALITY_MONITOR = f"""
WITH {DECODED_MESSAGES}
SELECT
    date_trunc('minute', broker_time) - to_minutes(minutes_back) AS window_start,
    count(*) AS messages,
    count(*) FILTER (NOT readable) AS unreadable,
    count(*) FILTER (readable AND user_id IS NULL) AS null_users,
    count(*) FILTER ({INVALID_TYPE}) AS invalid_types,
    CASE WHEN null_users > 0 THEN 'block'
        WHEN invalid_types > 0 OR unreadable > 0 THEN 'warn' ELSE 'pass'
    END AS verdict
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM decoded) GROUP BY 1
"""

STREAM_PARTITION_STALLS = """
SELECT
    partition_id, broker_time AS last_seen, max(msg_offset) AS last_offset,
    broker_time + INTERVAL 10 MINUTE AS stalled_at,
    lead(broker_time) OVER (PARTITION BY partition_id ORDER BY broker_time) AS resumed_at
FROM topic_messages GROUP BY partition_id, broker_time
QUALIFY coalesce(resumed_at, max(broker_time) OVER ()) >= stalled_at
"""

STREAM_USER_SESSIONS = f"""
WITH {DECODED_MESSAGES},
user_events AS (
    SELECT * FROM decoded
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL
        AND abs(epoch_us(event_time) - epoch_us(broker_time)) <= 600000000
),
{SESSIONS_OF_USER_EVENTS}
SELECT * EXCLUDE (session_number) FROM sessions
"""

STREAM_ALERT_NOTIFICATIONS = f"""
WITH {ALERT_STATES},
notifications AS (
    SELECT
        alert_name, subject, active_since,
        unnest([fired_at, resolved_at]) AS tick, unnest(['firing', 'resolved']) AS notification
    FROM incidents
),
reported AS (
    SELECT
        CASE metric WHEN 'kafka_consumergroup_lag' THEN 'HighKafkaLag'
            WHEN 'spark_streaming_batch_processing_time_seconds' THEN 'SparkHighProcessingTime'
            WHEN 'kafka_topic_partition_current_offset' THEN 'PipelineStalled'
        END AS alert_name,
        CASE metric WHEN 'kafka_consumergroup_lag' THEN consumer_group
            WHEN 'kafka_topic_partition_current_offset' THEN series_id ELSE ''
        END AS subject,
        max(sample_time) AS last_sample
    FROM samples GROUP BY 1, 2
)
SELECT alert_name, subject, tick, notification, active_since, value
FROM notifications
JOIN reported USING (alert_name, subject)
LEFT JOIN evaluations USING (alert_name, subject, tick)
WHERE tick <= last_sample
"""

STREAM_LAG_ALERT = f"""
SELECT subject AS consumer_group, tick, notification, active_since, value AS total_lag
FROM ({STREAM_ALERT_NOTIFICATIONS}) WHERE alert_name = 'HighKafkaLag'
"""

WATERMARKED_MESSAGES = """
watermarked AS (
    SELECT *,
        date_trunc('minute', event_time) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        max(event_time) OVER (ORDER BY arrival ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
            - INTERVAL 10 MINUTE AS watermark,
        window_end <= max(event_time) OVER () - INTERVAL 10 MINUTE AS closed
    FROM used
)"""

MINUTE_COUNT_BOUNDS = f"""
WITH {DECODED_MESSAGES},
used AS (SELECT * FROM decoded WHERE event_time IS NOT NULL),
{WATERMARKED_MESSAGES}
SELECT
    window_start, event_type,
    count(*) FILTER (watermark IS NULL OR window_end > watermark) AS at_least,
    count(*) AS at_most
FROM watermarked WHERE closed GROUP BY window_start, event_type
"""

DEDUPLICATED_COUNT_BOUNDS = f"""
WITH {DECODED_MESSAGES},
used AS (SELECT * FROM decoded WHERE event_time IS NOT NULL AND event_id IS NOT NULL),
{WATERMARKED_MESSAGES},
certain AS (
    SELECT event_id, true AS must_count FROM watermarked GROUP BY event_id
    HAVING count(DISTINCT (event_time, event_type)) = 1
        AND arg_min(watermark IS NULL OR event_time > watermark, arrival)
)
SELECT
    window_start, event_type,
    count(DISTINCT event_id) FILTER (must_count) AS at_least,
    count(DISTINCT event_id) AS at_most
FROM watermarked LEFT JOIN certain USING (event_id) WHERE closed GROUP BY window_start, event_type
"""

SILVER_ROWS_PER_MINUTE = f"""
WITH {DECODED_MESSAGES}
SELECT date_trunc('minute', event_time) AS window_start, event_type, count(*) AS silver_count
FROM first_arrivals GROUP BY ALL
"""

MESSAGE_OUTCOMES = f"""
WITH {DECODED_MESSAGES},
inserted AS (SELECT arrival FROM first_arrivals ANTI JOIN silver_events USING (event_id))
SELECT partition_id, msg_offset, CASE
    WHEN event_id IS NULL THEN 'quarantined'
    WHEN arrival IN (SELECT arrival FROM inserted) THEN 'inserted'
    ELSE 'duplicate'
END AS outcome
FROM decoded
"""

INGEST_OUTAGE_MONITORING = """
WITH messages AS (
    SELECT
        partition_id, msg_offset, epoch_us(broker_time) AS arrived_at,
        min(epoch_us(broker_time)) OVER () + 3600000000 AS stop, stop + 14400000000 AS resumption
    FROM topic_messages
),
ticks AS (
    SELECT unnest(generate_series(
        (min(arrived_at) + 14999999) // 15000000 * 15000000, max(arrived_at), 15000000
    )) AS now
    FROM messages
),
partitions AS (
    SELECT
        now, count(*) AS arrived,
        count(*) FILTER (arrived_at >= stop AND now < resumption) AS lag,
        min(arrived_at) <= now - 615000000 AS watched_long_enough,
        max(msg_offset) = min(max(msg_offset)) OVER (
            PARTITION BY partition_id ORDER BY now RANGE 900000000 PRECEDING
        ) AS unmoved
    FROM ticks JOIN messages ON arrived_at <= now GROUP BY now, partition_id
),
totals AS (
    SELECT
        now, sum(arrived)::BIGINT AS arrived, sum(lag)::BIGINT AS kafka_lag,
        count(*) FILTER (watched_long_enough AND unmoved) AS stalled_partitions
    FROM partitions GROUP BY now
)
SELECT
    make_timestamptz(now) AS tick, arrived, kafka_lag,
    if(kafka_lag < 1000, 'PASSED', 'FAILED') AS kafka_lag_sla,
    CASE
        WHEN kafka_lag <= 50000 THEN 'inactive'
        WHEN min(kafka_lag) OVER (ORDER BY now RANGE 120000000 PRECEDING) > 50000 THEN 'firing'
        ELSE 'pending'
    END AS lag_alert,
    stalled_partitions
FROM totals
"""
