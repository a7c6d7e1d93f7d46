WITH deciding AS (
    SELECT * FROM order_change WHERE sales_order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY change_id DESC) = 1
), merged AS (
    SELECT * FROM sales_order ANTI JOIN deciding USING (sales_order_id)
    UNION ALL SELECT * EXCLUDE (change_id, arrived_at, op) FROM deciding WHERE op <> 'D'
)
SELECT
    created_at::DATE AS created_date,
    currency_id,
    count(*) AS order_rows,
    coalesce(sum(units_sold::DECIMAL(20, 0) * unit_price), 0)::DECIMAL(38, 2) AS revenue
FROM merged GROUP BY 1, 2
