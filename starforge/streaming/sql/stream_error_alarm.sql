SELECT
    date_trunc('minute', ts) AS period_start,
    date_trunc('minute', ts) + INTERVAL 1 MINUTE AS period_end,
    count(DISTINCT log_id) AS error_count
FROM job_log
WHERE stage = 'extract' AND contains(message, 'ERROR')
GROUP BY 1, 2
