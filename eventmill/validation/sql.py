"""DuckDB SQL reference implementations that the validation queries are tested against."""

READINGS = r"""
answers AS (
    SELECT DISTINCT
        run_id, metric_name, http_status,
        CASE WHEN TRY(json_type(body)) = 'OBJECT' THEN body END AS document,
        json_extract_string(document, '$.data.result[0].value[1]') AS element
    FROM metric_responses
),
readings AS (
    SELECT run_id, metric_name,
        CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'request_failed'
            WHEN document IS NULL THEN 'bad_body'
            WHEN coalesce(json_extract_string(document, '$.data.result'), '[]') = '[]'
                THEN 'no_series'
            WHEN lower(element) IN ('nan', 'inf', '+inf', '-inf') THEN 'not_finite'
            WHEN regexp_full_match(element, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN 'ok'
            ELSE 'no_number'
        END AS reading,
        CASE WHEN reading = 'ok' THEN element::DOUBLE WHEN reading <> 'not_finite' THEN 0 END
            AS metric_value
    FROM answers
)"""

SERVICE_LEVEL_VERDICTS = """
    if(latency < 2, 'PASSED', 'FAILED') AS latency_sla,
    if(kafka_lag < 1000, 'PASSED', 'FAILED') AS kafka_lag_sla,
    if(throughput > 0 AND NOT isnan(throughput), 'PASSED', 'WARNING (No Traffic)')
        AS throughput_sla,
    latency_sla = 'PASSED' AND kafka_lag_sla = 'PASSED' AS slas_passed"""

EVALUATED_RUNS = f"""{READINGS},
asked AS (
    SELECT *,
        coalesce(reading NOT IN ('ok', 'not_finite'), true) AS missing,
        if(missing, 0, metric_value) AS value
    FROM (
        SELECT *, unnest(['kafka_lag', 'throughput', 'latency']) AS metric_name FROM validation_runs
    )
    LEFT JOIN readings USING (run_id, metric_name)
),
measured AS (
    SELECT
        run_id, deployment, finished_at,
        max(value) FILTER (metric_name = 'kafka_lag') AS kafka_lag,
        max(value) FILTER (metric_name = 'throughput') AS throughput,
        max(value) FILTER (metric_name = 'latency') AS latency,
        bool_or(missing) AS metrics_missing
    FROM asked GROUP BY ALL
),
passing_runs AS (
    SELECT run_id
    FROM (SELECT * FROM check_results QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id))
    WHERE outcome = 'PASSED' AND check_name IN ('load_test', 'e2e_test', 'dq_test', 'chaos_test')
    GROUP BY run_id HAVING count(DISTINCT check_name) = 4
),
judged AS (
    SELECT measured.*, {SERVICE_LEVEL_VERDICTS},
        passing_runs.run_id IS NOT NULL AS checks_passed,
        if(slas_passed AND checks_passed, 'SUCCESS', 'FAILED') AS status
    FROM measured LEFT JOIN passing_runs ON passing_runs.run_id = measured.run_id
)"""

EXTRACT_METRIC_RESPONSES = f"WITH {READINGS} SELECT * FROM readings"

VALIDATION_CYCLE = f"""
WITH {EVALUATED_RUNS} SELECT * EXCLUDE (latency_sla, kafka_lag_sla, throughput_sla) FROM judged
"""

VALIDATION_RUN_REPORTS = f"""
WITH {EVALUATED_RUNS},
outcomes AS (
    SELECT run_id, string_agg(check_name || '=' || outcome, ';' ORDER BY check_name) AS listed
    FROM (
        SELECT run_id, check_name, arg_max(outcome, attempt) AS outcome
        FROM check_results WHERE outcome IS NOT NULL GROUP BY run_id, check_name
    )
    GROUP BY run_id
)
SELECT
    run_id,
    strftime(finished_at, '%Y%m%d%H%M%S') AS report_id,
    strftime(finished_at, '%Y-%m-%dT%H:%M:%S.%f') AS report_time,
    if(status = 'SUCCESS', 'PASSED', 'FAILED') AS overall_status,
    coalesce(listed, '') AS functional_tests,
    latency_sla, kafka_lag_sla, throughput_sla
FROM judged LEFT JOIN outcomes USING (run_id)
"""

CHECK_FLAKINESS = """
WITH per_run AS (
    SELECT
        run_id, check_name, count(DISTINCT attempt) AS results,
        arg_min(outcome IS NOT DISTINCT FROM 'PASSED', attempt) AS first_passed,
        arg_max(outcome IS NOT DISTINCT FROM 'PASSED', attempt) AS last_passed
    FROM check_results GROUP BY run_id, check_name
)
SELECT
    deployment, check_name, count(*) AS runs, sum(results)::BIGINT AS executions,
    count(*) FILTER (NOT first_passed) AS first_failures,
    count(*) FILTER (NOT first_passed AND last_passed) AS healed,
    count(*) FILTER (first_passed AND NOT last_passed) AS relapsed,
    healed / nullif(first_failures, 0) AS heal_rate
FROM per_run JOIN validation_runs USING (run_id) GROUP BY deployment, check_name
"""

SLA_VERDICTS = f"""
SELECT deployment, recorded_at, {SERVICE_LEVEL_VERDICTS},
    coalesce(throughput = 0 AND latency = 0 AND kafka_lag = 0, false) AS metrics_missing
FROM run_history
"""

RUN_TREND = """
SELECT
    deployment,
    row_number() OVER (
        PARTITION BY deployment ORDER BY recorded_at, throughput NULLS FIRST, latency NULLS FIRST
    ) AS run_number,
    recorded_at,
    substring(recorded_at, nullif(strpos(recorded_at, 'T'), 0) + 1, 8) AS time_label,
    throughput, latency
FROM run_history
"""

RUN_OUTAGES = """
WITH observations AS (
    SELECT
        deployment, TRY_CAST(recorded_at || 'Z' AS TIMESTAMPTZ) AS seen,
        bool_and(status = 'SUCCESS') AS good,
        max(latency) FILTER (NOT isnan(latency)) AS latency,
        max(kafka_lag) FILTER (NOT isnan(kafka_lag)) AS kafka_lag
    FROM run_history WHERE seen IS NOT NULL GROUP BY 1, 2
),
recoveries AS (
    SELECT *,
        min(seen) FILTER (good) OVER (PARTITION BY deployment ORDER BY seen DESC) AS recovered_at
    FROM observations
)
SELECT
    deployment, min(seen) AS started_at, count(*) AS failed_observations, recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS recovery_seconds,
    max(latency) AS peak_latency, max(kafka_lag) AS peak_lag
FROM recoveries WHERE NOT good GROUP BY deployment, recovered_at
"""

RUN_REGRESSIONS = """
WITH runs AS (
    SELECT deployment, recorded_at, min(throughput) AS throughput, max(latency) AS latency
    FROM run_history
    WHERE isfinite(throughput) AND throughput > 0 AND isfinite(latency) AND latency > 0
    GROUP BY deployment, recorded_at
)
SELECT *,
    list_sum(list_sort(list(throughput) OVER recent)[5:6]) / 2 AS base_throughput,
    list_sum(list_sort(list(latency) OVER recent)[5:6]) / 2 AS base_latency,
    throughput < base_throughput / 2 OR latency > base_latency * 2 AS regressed
FROM runs
WINDOW recent AS (
    PARTITION BY deployment ORDER BY recorded_at ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 10
"""

LATENCY_CAPACITY_MODEL = """
SELECT
    deployment, count(*) AS runs,
    if(count(DISTINCT kafka_lag) > 1, regr_intercept(latency, kafka_lag), NULL) AS intercept,
    if(count(DISTINCT kafka_lag) > 1, regr_slope(latency, kafka_lag), NULL) AS slope,
    if(slope > 1e-9, (2 - intercept) / slope, NULL) AS lag_at_limit
FROM run_history WHERE isfinite(kafka_lag) AND isfinite(latency) AND latency > 0
GROUP BY deployment
"""

DEPLOYMENT_ERROR_BUDGET = """
WITH days AS (
    SELECT
        deployment, TRY_CAST(recorded_at AS TIMESTAMP)::DATE AS run_date,
        count(*) AS runs, count(*) FILTER (status <> 'SUCCESS') AS failures
    FROM run_history WHERE run_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, sum(failures) OVER last_week / sum(runs) OVER last_week / 0.05 AS budget_used
FROM days
WINDOW last_week AS (PARTITION BY deployment ORDER BY run_date RANGE INTERVAL 6 DAY PRECEDING)
"""
