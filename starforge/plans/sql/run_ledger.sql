WITH new_run AS (
    SELECT 'address' AS table_name, count(*) AS row_count FROM address
    UNION ALL SELECT 'counterparty', count(*) FROM counterparty
    UNION ALL SELECT 'currency', count(*) FROM currency
    UNION ALL SELECT 'department', count(*) FROM department
    UNION ALL SELECT 'design', count(*) FROM design
    UNION ALL SELECT 'sales_order', count(*) FROM sales_order
    UNION ALL SELECT 'staff', count(*) FROM staff
), entries AS (
    SELECT stage, run_id, table_name, max(row_count) AS row_count FROM run_history GROUP BY ALL
    UNION ALL
    SELECT
        'extract',
        (SELECT coalesce(max(run_id), 0) + 1 FROM run_history WHERE stage = 'extract'),
        table_name,
        row_count
    FROM new_run
)
SELECT
    stage,
    run_id,
    count(table_name) AS table_count,
    coalesce(sum(row_count) FILTER (table_name IS NOT NULL), 0)::BIGINT AS total_rows,
    run_id = max(run_id) OVER (PARTITION BY stage) AS is_latest
FROM entries GROUP BY stage, run_id
