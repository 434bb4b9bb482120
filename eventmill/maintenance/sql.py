"""DuckDB reference SQL used by the tests to validate the file log queries."""

FILE_STATES = """
states AS (
    SELECT *, max(committed_at) OVER () AS as_of FROM file_actions
    QUALIFY commit_version = max(commit_version) OVER (PARTITION BY table_root, file_path)
)"""

VACUUM_EXPIRED_FILES = f"""
WITH {FILE_STATES}
SELECT
    table_root, file_path, committed_at AS retired_at, size_bytes,
    NOT (
        starts_with(file_path, '/') OR contains(file_path, '://')
        OR list_contains(string_split(file_path, '/'), '..')
    ) AS deletable
FROM states WHERE action_kind = 'remove' AND committed_at < as_of - INTERVAL 168 HOUR
"""

USER_LOOKUP_FILE_SKIPPING = f"""
WITH {FILE_STATES},
live AS (SELECT * FROM states WHERE action_kind = 'add' AND ends_with(table_root, '/silver'))
SELECT
    user_id,
    count(file_path) AS files_read,
    coalesce(sum(size_bytes), 0)::BIGINT AS bytes_read,
    (SELECT count(*) FROM live) - count(file_path) AS files_skipped
FROM (SELECT DISTINCT user_id FROM feature_requests WHERE user_id IS NOT NULL)
LEFT JOIN live
    ON min_user_id IS NULL OR max_user_id IS NULL OR user_id BETWEEN min_user_id AND max_user_id
GROUP BY user_id
"""

TABLE_STORAGE_HISTORY = """
WITH days AS (
    SELECT
        table_root, committed_at::DATE AS commit_date,
        count(DISTINCT commit_version) AS commits,
        count(*) FILTER (action_kind = 'add') AS files_added,
        sum(if(action_kind = 'add', size_bytes, 0))::BIGINT AS bytes_added,
        count(*) FILTER (action_kind = 'remove') AS files_removed,
        sum(if(action_kind = 'remove', size_bytes, 0))::BIGINT AS bytes_removed
    FROM file_actions GROUP BY 1, 2
)
SELECT *,
    (sum(files_added - files_removed) OVER so_far)::BIGINT AS live_files,
    (sum(bytes_added - bytes_removed) OVER so_far)::BIGINT AS live_bytes
FROM days WINDOW so_far AS (PARTITION BY table_root ORDER BY commit_date)
"""

SMALL_LIVE_FILES = f"""
WITH {FILE_STATES}
SELECT table_root, file_path, size_bytes
FROM states WHERE action_kind = 'add' AND size_bytes < 134217728
"""

ORPHAN_FILE_AUDIT = """
SELECT DISTINCT table_root, file_path, size_bytes, modified_at, CASE
    WHEN table_root NOT IN (SELECT table_root FROM file_actions) THEN 'unknown_table'
    WHEN modified_at IS NULL THEN 'unknown_age'
    WHEN modified_at + INTERVAL 168 HOUR < (SELECT max(committed_at) FROM file_actions)
        THEN 'expired'
    ELSE 'recent'
END AS verdict
FROM storage_listing ANTI JOIN file_actions USING (table_root, file_path)
WHERE len(list_filter(string_split(file_path, '/'), lambda part: left(part, 1) IN ('_', '.'))) = 0
"""

RESTORABLE_TABLE_VERSIONS = """
WITH versions AS (
    SELECT table_root, commit_version, max(committed_at) AS committed_at
    FROM file_actions GROUP BY ALL
),
stored AS (SELECT DISTINCT table_root, file_path, size_bytes AS stored_bytes FROM storage_listing),
spells AS (
    SELECT
        table_root AS root, action_kind, size_bytes, commit_version AS since,
        lead(commit_version) OVER (PARTITION BY table_root, file_path ORDER BY since) AS until,
        CASE
            WHEN starts_with(file_path, '/') OR contains(file_path, '://')
                OR list_contains(string_split(file_path, '/'), '..') THEN 'external'
            WHEN stored_bytes IS NULL THEN 'missing'
            WHEN stored_bytes != size_bytes THEN 'damaged'
        END AS state
    FROM file_actions LEFT JOIN stored USING (table_root, file_path)
)
SELECT
    table_root, commit_version, committed_at,
    count(root) AS live_files, coalesce(sum(size_bytes), 0)::BIGINT AS live_bytes,
    count(*) FILTER (state = 'external') AS external_files,
    count(*) FILTER (state = 'missing') AS missing_files,
    count(*) FILTER (state = 'damaged') AS damaged_files,
    missing_files + damaged_files = 0 AS restorable
FROM versions LEFT JOIN spells
    ON root = table_root AND action_kind = 'add' AND since <= commit_version
    AND commit_version < coalesce(until, 9223372036854775807)
GROUP BY table_root, commit_version, committed_at
"""
