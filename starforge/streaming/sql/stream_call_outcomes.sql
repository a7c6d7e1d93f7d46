WITH lines AS (
    SELECT *, min(ts) FILTER (starts_with(message, 'START')) OVER (PARTITION BY stage, request_id)
        AS started_at
    FROM job_log WHERE request_id IS NOT NULL
)
SELECT
    stage,
    request_id,
    started_at,
    min(ts) FILTER (
        starts_with(message, 'END') AND ts BETWEEN started_at AND started_at + INTERVAL 15 MINUTE
    ) AS ended_at,
    count(DISTINCT log_id) FILTER (contains(message, 'ERROR')) AS error_count,
    CASE
        WHEN started_at IS NULL THEN 'no_start'
        WHEN ended_at IS NULL THEN 'unfinished'
        WHEN error_count > 0 THEN 'failed'
        ELSE 'ok'
    END AS outcome
FROM lines GROUP BY stage, request_id, started_at
