SELECT
    stage,
    date_trunc('minute', ts) AS period_start,
    count(DISTINCT log_id) AS line_count,
    count(DISTINCT log_id) FILTER (contains(message, 'ERROR')) AS error_count
FROM job_log GROUP BY 1, 2
