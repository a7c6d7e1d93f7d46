SELECT DISTINCT log_id, ts, stage, request_id, message FROM job_log WHERE contains(message, 'ERROR')
