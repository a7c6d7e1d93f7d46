WITH deciding AS (
    SELECT * FROM order_change WHERE sales_order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY change_id DESC) = 1
), merged AS (
    SELECT * FROM sales_order ANTI JOIN deciding USING (sales_order_id)
    UNION ALL SELECT * EXCLUDE (change_id, arrived_at, op) FROM deciding WHERE op <> 'D'
)
SELECT
    date_trunc('month', created_at)::DATE AS month_start,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    coalesce(sum(units_sold) FILTER (is_after), 0)::BIGINT AS units_after,
    count(*) FILTER (sales_order_id IN (SELECT sales_order_id FROM deciding)) > 0 AS rewritten
FROM (SELECT *, false AS is_after FROM sales_order UNION ALL SELECT *, true FROM merged)
GROUP BY 1
