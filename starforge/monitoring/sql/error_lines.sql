SELECT
    log_id, ts, stage, request_id, message,
    CASE WHEN request_id IS NOT NULL
        THEN lag(message) OVER (PARTITION BY stage, request_id ORDER BY ts, log_id)
    END AS previous_message
FROM (SELECT DISTINCT * FROM job_log)
QUALIFY contains(message, 'ERROR')
