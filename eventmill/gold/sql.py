"""DuckDB reference SQL that the tests compare the gold queries against."""

USER_TOTALS = """
    user_id,
    count(event_id) AS total_events,
    count(*) FILTER (event_type = 'purchase') AS total_purchases,
    max(event_time) AS last_active"""

MINUTE_TOTALS = """
    date_trunc('minute', event_time) AS window_start,
    date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
    event_type,
    count(*) AS event_count"""

USER_EVENTS = """
user_events AS (
    SELECT *, event_time::DATE AS event_date FROM silver_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)"""

SESSIONS_OF_USER_EVENTS = """
starts AS (
    SELECT *,
        coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER by_user) >= 1800000000, true)
            AS starts_session
    FROM user_events WINDOW by_user AS (PARTITION BY user_id ORDER BY event_time)
),
numbered AS (
    SELECT *,
        count(*) FILTER (starts_session) OVER (PARTITION BY user_id ORDER BY event_time)
            AS session_number
    FROM starts
),
sessions AS (
    SELECT
        user_id, session_number, min(event_time) AS session_start, max(event_time) AS session_end,
        count(DISTINCT event_id) AS event_count,
        count(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchase_count
    FROM numbered GROUP BY user_id, session_number
)"""

GOLD_USER_METRICS = f"SELECT {USER_TOTALS} FROM silver_events GROUP BY ALL"

MINUTE_COUNTS_BACKFILL = f"""
SELECT {MINUTE_TOTALS} FROM silver_events WHERE event_time IS NOT NULL GROUP BY ALL
"""

GOLD_COUNT_ROLLUPS = """
WITH periods AS (
    SELECT grain, date_trunc(grain, event_time) AS period_start, event_type, user_id
    FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM silver_events)
    WHERE event_time IS NOT NULL
)
SELECT
    grain, period_start, grouping(event_type) = 1 AS all_types, event_type,
    count(*) AS event_count, count(DISTINCT user_id) AS active_users
FROM periods GROUP BY grain, period_start, ROLLUP (event_type)
"""

USER_SESSIONS = f"WITH {USER_EVENTS}, {SESSIONS_OF_USER_EVENTS} SELECT * FROM sessions"

PURCHASE_FUNNEL = f"""
WITH {USER_EVENTS},
views AS (
    SELECT user_id, event_date, min(event_time) AS viewed
    FROM user_events WHERE event_type = 'view' GROUP BY ALL
),
clicks AS (
    SELECT user_id, event_date, min(event_time) AS clicked
    FROM user_events JOIN views USING (user_id, event_date)
    WHERE event_type = 'click' AND event_time > viewed GROUP BY ALL
),
purchases AS (
    SELECT user_id, event_date, min(event_time) AS bought
    FROM user_events JOIN clicks USING (user_id, event_date)
    WHERE event_type = 'purchase' AND event_time > clicked GROUP BY ALL
)
SELECT
    event_date, count(viewed) AS viewers, count(clicked) AS clickers, count(bought) AS buyers,
    buyers / viewers AS conversion
FROM views
LEFT JOIN clicks USING (user_id, event_date)
LEFT JOIN purchases USING (user_id, event_date)
GROUP BY event_date
"""

USER_RETENTION_COHORTS = f"""
WITH {USER_EVENTS},
cohorts AS (SELECT user_id, min(event_date) AS cohort_date FROM user_events GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM cohorts GROUP BY cohort_date)
SELECT
    cohort_date, (event_date - cohort_date)::INT AS day_offset, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM user_events JOIN cohorts USING (user_id) JOIN sizes USING (cohort_date)
GROUP BY 1, 2, 3
"""
