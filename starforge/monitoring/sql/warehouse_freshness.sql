WITH runs AS (
    SELECT stage, run_id, max(finished_at) AS ended_at
    FROM run_history WHERE finished_at IS NOT NULL GROUP BY 1, 2
), firsts AS (
    SELECT stage, ended_at, min(run_id) AS run_id FROM runs GROUP BY 1, 2
)
SELECT
    e.run_id AS extract_run_id,
    e.ended_at AS extracted_at,
    t.run_id AS transform_run_id,
    l.run_id AS load_run_id,
    (epoch_us(l.ended_at) - epoch_us(e.ended_at)) // 1000000 AS lag_seconds,
    coalesce(lag_seconds > 900, true) AS is_late
FROM (SELECT * FROM runs WHERE stage = 'extract') e
ASOF LEFT JOIN (SELECT * FROM firsts WHERE stage = 'transform') t ON e.ended_at <= t.ended_at
ASOF LEFT JOIN (SELECT * FROM firsts WHERE stage = 'load') l ON t.ended_at <= l.ended_at
