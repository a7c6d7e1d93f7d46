WITH lines AS (
    SELECT *, min(ts) FILTER (starts_with(message, 'START')) OVER (PARTITION BY stage, request_id)
        AS started_at
    FROM job_log WHERE request_id IS NOT NULL
), calls AS (
    SELECT stage, started_at, min(epoch_us(ts) - epoch_us(started_at)) FILTER (
        starts_with(message, 'END') AND ts >= started_at
    ) AS micros, micros // 1000000 AS seconds
    FROM lines WHERE started_at IS NOT NULL
    GROUP BY stage, request_id, started_at
)
SELECT
    stage,
    started_at::DATE AS start_date,
    count(*) AS started,
    count(seconds) AS finished,
    count(*) FILTER (micros > 15 * 60 * 1000000) AS over_timeout,
    list(seconds ORDER BY seconds NULLS LAST)[(count(seconds) + 1) // 2] AS p50_seconds,
    list(seconds ORDER BY seconds NULLS LAST)[(95 * count(seconds) + 99) // 100] AS p95_seconds,
    max(seconds) AS max_seconds
FROM calls GROUP BY 1, 2
