WITH lines AS (
    SELECT
        stage,
        date_trunc('minute', ts) + INTERVAL 1 MINUTE AS period_end,
        arrived_at,
        contains(message, 'ERROR') AS is_error,
        unnest([0, 60, 300, 900, 3600]) AS wait_seconds
    FROM (SELECT DISTINCT * FROM job_log)
), judged AS (
    SELECT *, arrived_at > period_end + to_seconds(wait_seconds) AS is_late FROM lines
)
SELECT
    stage,
    wait_seconds,
    count(*) AS line_count,
    count(*) FILTER (is_late) AS late_lines,
    count(*) FILTER (is_late AND is_error) AS late_errors,
    count(DISTINCT period_end) FILTER (is_error)
        - count(DISTINCT period_end) FILTER (is_error AND NOT is_late) AS missed_periods
FROM judged GROUP BY 1, 2
