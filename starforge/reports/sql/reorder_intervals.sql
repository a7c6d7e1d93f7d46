WITH times AS (
    SELECT DISTINCT counterparty_id, created_at, epoch_us(created_at) AS micros
    FROM sales_order WHERE counterparty_id IS NOT NULL AND created_at IS NOT NULL
), gaps AS (
    SELECT *, (micros - lag(micros) OVER (PARTITION BY counterparty_id ORDER BY micros)) // 1000000
        AS gap
    FROM times
)
SELECT
    counterparty_id,
    count(*) AS order_times,
    max(created_at) AS last_order_at,
    list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap_seconds,
    max(gap) AS max_gap_seconds,
    ((SELECT max(micros) FROM times) - max(micros)) // 1000000 > max(gap) AS is_overdue
FROM gaps GROUP BY 1
