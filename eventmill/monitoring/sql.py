"""DuckDB SQL reference implementations that the tests compare the monitoring queries against."""

COUNTERS = """
    ('kafka_topic_partition_current_offset', 'kafka_server_brokertopicmetrics_messagesin_total')"""

SAMPLES = """
samples AS (
    SELECT *,
        lag(sample_time) OVER series AS previous_time,
        lead(sample_time) OVER series AS next_time,
        CASE WHEN sample_value < lag(sample_value) OVER series THEN sample_value
            ELSE coalesce(sample_value - lag(sample_value) OVER series, 0)
        END AS rise
    FROM (
        SELECT DISTINCT
            metric, series_id, sample_time, sample_value,
            coalesce(series_labels['consumergroup'], '') AS consumer_group,
            coalesce(series_labels['topic'], '') AS topic
        FROM metric_samples WHERE isfinite(sample_value)
    )
    WINDOW series AS (PARTITION BY metric, series_id ORDER BY sample_time)
)"""

SERIES_AT_TICKS = f"""{SAMPLES},
in_range AS (
    SELECT *, make_timestamptz(micros) AS tick, (micros - epoch_us(previous_time)) / 1e6 AS reach
    FROM (
        SELECT *, unnest(generate_series(
            (epoch_us(sample_time) + 14999999) // 15000000 * 15000000,
            epoch_us(sample_time) + 300000000,
            15000000
        )) AS micros
        FROM samples
    )
),
instants AS (
    SELECT
        metric, series_id, tick,
        max(sample_time) AS newest_time,
        arg_max(sample_value, sample_time) AS value,
        arg_max(consumer_group, sample_time) AS consumer_group,
        sum(rise) FILTER (reach <= 60) * 1e6
            / (epoch_us(newest_time) - epoch_us(min(previous_time) FILTER (reach <= 60)))
            AS rate_1m,
        sum(rise) FILTER (reach <= 300) * 1e6
            / (epoch_us(newest_time) - epoch_us(min(sample_time))) AS rate_5m
    FROM in_range GROUP BY metric, series_id, tick
),
group_lag AS (
    SELECT consumer_group AS subject, tick, sum(value) AS value
    FROM instants WHERE metric = 'kafka_consumergroup_lag' GROUP BY ALL
)"""

ALERT_STATES = f"""{SERIES_AT_TICKS},
evaluations AS (
    SELECT
        'HighKafkaLag' AS alert_name, 'critical' AS severity, 2 AS hold_minutes,
        subject, tick, value, value > 50000 AS breaching
    FROM group_lag
    UNION ALL BY NAME
    SELECT
        'SparkHighProcessingTime' AS alert_name, 'warning' AS severity, 5 AS hold_minutes,
        '' AS subject, tick, avg(value) AS value, avg(instants.value) > 30 AS breaching,
        count(*) AS series_count
    FROM instants WHERE metric = 'spark_streaming_batch_processing_time_seconds' GROUP BY tick
    UNION ALL BY NAME
    SELECT
        'PipelineStalled' AS alert_name, 'critical' AS severity, 10 AS hold_minutes,
        series_id AS subject, tick, value, rate_5m = 0 AS breaching
    FROM instants WHERE metric = 'kafka_topic_partition_current_offset' AND rate_5m IS NOT NULL
),
states AS (
    SELECT *,
        min(tick) OVER (PARTITION BY alert_name, subject, run) AS active_since,
        if(tick >= active_since + to_minutes(hold_minutes), 'firing', 'pending') AS alert_state
    FROM (
        SELECT *,
            epoch(tick) / 15 - row_number() OVER (PARTITION BY alert_name, subject ORDER BY tick)
                AS run
        FROM evaluations WHERE breaching
    )
),
incidents AS (
    SELECT
        alert_name, subject, active_since,
        min(tick) AS fired_at, max(tick) + INTERVAL 15 SECOND AS resolved_at, severity
    FROM states WHERE alert_state = 'firing' GROUP BY ALL
)"""

METRIC_INSTANT_VALUES = f"""
WITH {SERIES_AT_TICKS}
SELECT metric, series_id, tick, newest_time AS sample_time, value AS sample_value FROM instants
"""

COUNTER_RATES = f"""
WITH {SERIES_AT_TICKS}
SELECT metric, series_id, tick, rate_1m, rate_5m
FROM instants WHERE metric IN {COUNTERS} AND rate_5m IS NOT NULL
"""

METRIC_SNAPSHOT = f"""
WITH {SERIES_AT_TICKS},
firsts AS (
    SELECT
        tick,
        arg_min(value, series_id) FILTER (metric = 'kafka_consumergroup_lag') AS behind,
        arg_min(rate_1m, series_id)
            FILTER (metric = 'kafka_server_brokertopicmetrics_messagesin_total') AS rate,
        arg_min(value, series_id) FILTER (metric = 'spark_streaming_processingTime') AS took
    FROM instants GROUP BY tick
)
SELECT
    tick, coalesce(behind, 0) AS kafka_lag, coalesce(rate, 0) AS throughput,
    coalesce(took, 0) AS latency, behind IS NULL OR rate IS NULL OR took IS NULL AS metrics_missing
FROM firsts WHERE coalesce(behind, rate, took) IS NOT NULL
"""

SLA_COMPLIANCE_HOURLY = f"""
WITH {SERIES_AT_TICKS},
judged AS (
    SELECT 'kafka_lag' AS sla_name, subject, tick, value, value < 1000 AS complies FROM group_lag
    UNION ALL
    SELECT 'latency', series_id, tick, value, value < 2
    FROM instants WHERE metric = 'spark_streaming_processingTime'
)
SELECT
    sla_name, subject, date_trunc('hour', tick) AS hour_start,
    count(*) AS observed_ticks, count(*) FILTER (complies) AS compliant_ticks,
    compliant_ticks / observed_ticks AS compliance, max(value) AS worst_value
FROM judged GROUP BY 1, 2, 3
"""

CONSUMER_LAG_ALERT = f"""
WITH {ALERT_STATES}
SELECT
    subject AS consumer_group, tick, value AS total_lag, active_since, alert_state, severity,
    'High Kafka Lag detected in group ' || subject AS summary
FROM states WHERE alert_name = 'HighKafkaLag'
"""

SLOW_BATCH_ALERT = f"""
WITH {ALERT_STATES}
SELECT
    tick, series_count, value AS mean_seconds, active_since, alert_state, severity,
    'High Spark processing time' AS summary
FROM states WHERE alert_name = 'SparkHighProcessingTime'
"""

STALLED_OFFSET_ALERT = f"""
WITH {ALERT_STATES}
SELECT
    subject AS series_id, tick, value AS current_offset, active_since, alert_state, severity,
    'Pipeline Stalled' AS summary
FROM states WHERE alert_name = 'PipelineStalled'
"""

ALERT_RULE_INCIDENTS = f"WITH {ALERT_STATES} SELECT * FROM incidents"

SCRAPE_GAPS = f"""
WITH {SAMPLES}
SELECT
    metric, series_id, sample_time AS last_seen, next_time AS resumed_at,
    (epoch_us(coalesce(next_time, max(sample_time) OVER ())) - epoch_us(sample_time)) / 1e6
        AS silence_seconds
FROM samples QUALIFY silence_seconds > 300
"""

METRIC_DOWNSAMPLE = f"""
WITH {SAMPLES}
SELECT
    metric, series_id, time_bucket(INTERVAL 5 MINUTE, sample_time) AS bucket_start,
    count(*) AS sample_count, min(sample_value) AS min_value, max(sample_value) AS max_value,
    avg(sample_value) AS mean_value, arg_max(sample_value, sample_time) AS newest_value,
    sum(rise) FILTER (metric IN {COUNTERS}) AS increase
FROM samples GROUP BY 1, 2, 3
"""

INTAKE_CAP_BACKLOG = f"""
WITH RECURSIVE {SAMPLES},
minutes AS MATERIALIZED (
    SELECT
        topic, date_trunc('minute', sample_time) AS minute_start, sum(rise) AS arrivals,
        row_number() OVER (PARTITION BY topic ORDER BY minute_start) AS number
    FROM samples WHERE metric = 'kafka_topic_partition_current_offset' GROUP BY 1, 2
),
backlogs AS (
    SELECT *, greatest(arrivals - 60000, 0) AS backlog FROM minutes WHERE number = 1
    UNION ALL
    SELECT this.*, greatest(
        earlier.backlog + this.arrivals
            - 1000 * (epoch(this.minute_start) - epoch(earlier.minute_start)),
        0
    )
    FROM backlogs AS earlier
    JOIN minutes AS this ON this.topic = earlier.topic AND this.number = earlier.number + 1
)
SELECT topic, minute_start, arrivals, backlog, backlog > 50000 AS over_limit FROM backlogs
"""

METRIC_ANOMALIES = f"""
WITH {SAMPLES},
centred AS (
    SELECT
        metric, series_id, sample_time, sample_value,
        median(sample_value) OVER (PARTITION BY metric, series_id) AS baseline
    FROM samples
    WHERE metric IN (
        'kafka_consumergroup_lag',
        'spark_streaming_batch_processing_time_seconds',
        'spark_streaming_processingTime'
    )
)
SELECT *,
    median(abs(sample_value - baseline)) OVER (PARTITION BY metric, series_id) AS spread,
    (sample_value - baseline) / (1.4826 * spread) AS score
FROM centred QUALIFY spread > 0 AND score > 6
"""
