WITH runs AS (
    SELECT
        run_id,
        count(*) AS row_count,
        count(DISTINCT nullif(sales_order_id, '')) AS order_count,
        run_id IN (SELECT run_id FROM run_history WHERE stage = 'extract') AS is_complete
    FROM order_snapshot GROUP BY run_id
)
SELECT *, is_complete AND run_id = (SELECT max(run_id) FROM runs WHERE is_complete) AS is_current
FROM runs
