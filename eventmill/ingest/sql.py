"""Reference DuckDB SQL for the ingest queries, used by the tests to verify their results."""

DECODED_MESSAGES = """
documents AS (
    SELECT *, CASE WHEN TRY(json_type(text)) = 'OBJECT' THEN text END AS document
    FROM (SELECT *, TRY(decode(payload)) AS text FROM topic_messages)
),
decoded AS (
    SELECT
        partition_id, msg_offset, broker_time,
        document IS NOT NULL AS readable,
        json_extract_string(document, '$.event_id') AS event_id,
        json_extract_string(document, '$.user_id') AS user_id,
        json_extract_string(document, '$.event_type') AS event_type,
        CASE WHEN json_type(document, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(document, '$.timestamp') AS BIGINT)
        END AS timestamp_ms,
        CASE WHEN json_type(document, '$.metadata') = 'OBJECT'
            THEN TRY_CAST(json_extract(document, '$.metadata') AS MAP(VARCHAR, VARCHAR))
        END AS metadata,
        broker_time AS ingestion_timestamp,
        CASE WHEN timestamp_ms BETWEEN 0 AND 253402300799999
            THEN make_timestamptz(timestamp_ms * 1000)
        END AS event_time,
        row_number() OVER (ORDER BY broker_time, partition_id, msg_offset) AS arrival
    FROM documents
),
first_arrivals AS (
    SELECT * FROM decoded WHERE event_id IS NOT NULL
    QUALIFY arrival = min(arrival) OVER (PARTITION BY event_id)
)"""

CHECKED_MESSAGES = f"""{DECODED_MESSAGES},
checked AS (
    SELECT *, CASE WHEN NOT readable THEN ['unreadable'] ELSE list_filter([
        CASE WHEN event_id IS NULL THEN 'missing_event_id' END,
        CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
        CASE WHEN event_type IS NULL THEN 'missing_event_type' END,
        CASE WHEN timestamp_ms IS NULL THEN 'missing_timestamp' END,
        CASE WHEN event_type NOT IN ('click', 'view', 'purchase') THEN 'invalid_event_type' END,
        CASE WHEN list_count(map_values(metadata)) < cardinality(metadata)
            THEN 'null_metadata_value' END
    ], lambda reason: reason IS NOT NULL) END AS reasons
    FROM decoded
)"""

MERGED_SILVER = f"""{DECODED_MESSAGES},
merged AS (
    SELECT *, false AS is_new FROM silver_events
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM first_arrivals ANTI JOIN silver_events USING (event_id)
)"""

HIGH_WATERMARKS = f"""{DECODED_MESSAGES},
marked AS (
    SELECT *,
        date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
        max(event_time) OVER (ORDER BY arrival ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
            AS high_mark
    FROM decoded WHERE event_time IS NOT NULL
)"""

PARSE_EVENT_PAYLOADS = f"""
WITH {DECODED_MESSAGES}
SELECT
    partition_id, msg_offset, readable, event_id, user_id, event_type, timestamp_ms, event_time,
    ingestion_timestamp,
    coalesce(array_to_string(list_transform(
        list_sort(map_entries(metadata)), lambda entry: concat_ws('=', entry.key, entry.value)
    ), ';'), '') AS metadata_text
FROM decoded
"""

EVENT_CONTRACT_VIOLATIONS = f"""
WITH {CHECKED_MESSAGES}
SELECT
    partition_id, msg_offset, event_id,
    array_to_string(reasons, ',') AS reasons, len(checked.reasons)::INT AS reason_count
FROM checked WHERE len(checked.reasons) > 0
"""

MERGE_NEW_EVENTS = f"""
WITH {MERGED_SILVER}
SELECT
    event_id, user_id, event_type, timestamp_ms, event_time, ingestion_timestamp,
    metadata['source'] AS source, is_new
FROM merged
"""

BRONZE_REPLAY_REBUILD = f"""
WITH {CHECKED_MESSAGES}
SELECT
    event_id, user_id, event_type, event_time, ingestion_timestamp, partition_id, msg_offset,
    deliveries
FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries FROM checked)
WHERE len(reasons) = 0
QUALIFY arrival = min(arrival) OVER (PARTITION BY event_id)
"""

GOLD_SILVER_RECONCILIATION = f"""
WITH {DECODED_MESSAGES}
SELECT
    date_trunc('minute', event_time) AS window_start, event_type,
    count(*) AS deliveries,
    count(*) FILTER (is_first) AS first_deliveries,
    count(event_id) FILTER (NOT is_first) AS retries,
    count(*) FILTER (event_id IS NULL) AS without_id,
    deliveries = first_deliveries AS matches
FROM (SELECT *, arrival IN (SELECT arrival FROM first_arrivals) AS is_first FROM decoded)
GROUP BY 1, 2
"""

DUPLICATE_DELIVERY_AUDIT = f"""
WITH {DECODED_MESSAGES}
SELECT
    event_id,
    count(arrival) AS deliveries,
    count(DISTINCT partition_id) AS partition_count,
    count(*) - count(arrival) AS stored_rows,
    count(DISTINCT (user_id, event_type, timestamp_ms)) AS versions,
    min(broker_time) AS first_arrival,
    (epoch_us(max(broker_time)) - epoch_us(min(broker_time))) // 1000 AS spread_ms
FROM (SELECT * FROM decoded UNION ALL BY NAME SELECT * FROM silver_events)
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING deliveries >= 2 OR (deliveries >= 1 AND stored_rows >= 1)
"""

BOTH_TOPICS = """
topics AS (
    SELECT 'json' AS topic, * FROM topic_messages
    UNION ALL
    SELECT 'avro' AS topic, * FROM avro_messages
)"""

OFFSET_GAP_AUDIT = f"""
WITH {BOTH_TOPICS}
SELECT
    topic, partition_id,
    lag(msg_offset) OVER neighbours + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count,
    lag(broker_time) OVER neighbours AS time_before,
    broker_time AS time_after
FROM topics
WINDOW neighbours AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0
"""

PAYLOAD_FIELD_DRIFT = f"""
WITH {DECODED_MESSAGES},
members AS (
    SELECT broker_time, member.key AS field_name,
        CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type)
        END AS json_type,
        CASE WHEN field_name IN ('event_id', 'user_id', 'event_type') THEN 'string'
            WHEN field_name = 'timestamp' THEN 'number'
            WHEN field_name = 'metadata' THEN 'object'
        END AS expected
    FROM documents, json_each(document) AS member
)
SELECT
    field_name, json_type, count(*) AS messages,
    min(broker_time) AS first_seen, max(broker_time) AS last_seen,
    CASE WHEN expected IS NULL THEN 'unknown_field'
        WHEN expected = json_type THEN 'none' ELSE 'wrong_type'
    END AS drift
FROM members GROUP BY field_name, json_type, expected
"""

WATERMARK_LATENESS_PROFILE = f"""
WITH {HIGH_WATERMARKS},
judged AS (
    SELECT delay_minutes, window_end, window_end <= high_mark - to_minutes(delay_minutes) AS late
    FROM unnest([0, 1, 5, 10, 30, 60]) AS delays(delay_minutes) LEFT JOIN marked ON true
)
SELECT
    delay_minutes,
    count(window_end) AS messages,
    count(*) FILTER (late) AS late_messages,
    count(DISTINCT window_end) FILTER (late) AS late_windows,
    late_messages / nullif(messages, 0) AS late_share
FROM judged GROUP BY delay_minutes
"""

BROKEN_EVENT_RECOVERY = f"""
WITH {CHECKED_MESSAGES}
SELECT
    event_id,
    array_to_string(arg_min(reasons, arrival), ',') AS reasons,
    min(broker_time) AS first_arrival,
    count(*) AS deliveries,
    min(broker_time) FILTER (len(checked.reasons) = 0) AS repaired_at
FROM checked WHERE event_id IS NOT NULL
GROUP BY event_id HAVING len(arg_min(checked.reasons, arrival)) > 0
"""

PARTITION_LOAD_BALANCE = f"""
WITH {BOTH_TOPICS},
loads AS (
    SELECT topic, date_trunc('hour', broker_time) AS hour_start, partition_id, count(*) AS taken
    FROM topics GROUP BY ALL
),
hours AS (
    SELECT
        topic, hour_start,
        (
            SELECT count(DISTINCT partition_id) FROM loads AS past
            WHERE past.topic = loads.topic AND past.hour_start <= loads.hour_start
        ) AS partitions,
        count(*) AS active_partitions, sum(taken)::BIGINT AS messages,
        first(partition_id ORDER BY taken DESC, partition_id) AS busiest_partition,
        max(taken) AS most
    FROM loads GROUP BY topic, hour_start
)
SELECT * EXCLUDE (most), most * partitions / messages AS imbalance FROM hours
"""
