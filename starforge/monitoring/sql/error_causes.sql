SELECT
    ts::DATE AS log_date,
    stage,
    nullif(regexp_extract(message, 'sqlstate=([0-9A-Z]{5})', 1), '') AS sqlstate,
    CASE
        WHEN sqlstate IN ('28P01', '3D000') THEN 'connection'
        WHEN sqlstate IN ('42703', '42P01') THEN 'query'
        ELSE 'other'
    END AS cause,
    count(DISTINCT log_id) AS error_count,
    count(DISTINCT request_id) AS request_count,
    min(ts) AS first_at,
    max(ts) AS last_at
FROM job_log WHERE contains(message, 'ERROR')
GROUP BY 1, 2, 3
