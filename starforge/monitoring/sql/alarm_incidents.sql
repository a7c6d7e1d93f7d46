WITH minutes AS (
    SELECT
        stage,
        date_trunc('minute', ts) AS period_start,
        count(DISTINCT log_id) AS line_count,
        count(DISTINCT log_id) FILTER (contains(message, 'ERROR')) AS error_count
    FROM job_log GROUP BY 1, 2
)
SELECT
    bad.stage,
    min(bad.period_start) AS raised_at,
    calm.period_start AS cleared_at,
    count(*) AS error_minutes,
    sum(bad.error_count)::BIGINT AS error_count
FROM (SELECT * FROM minutes WHERE error_count > 0) bad
ASOF LEFT JOIN (SELECT * FROM minutes WHERE error_count = 0) calm
    ON calm.stage = bad.stage AND bad.period_start < calm.period_start
GROUP BY bad.stage, calm.period_start
