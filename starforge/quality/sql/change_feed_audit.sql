WITH changes AS (
    SELECT change_id, arrived_at, op, sales_order_id, count(*) AS deliveries
    FROM order_change GROUP BY ALL
), compared AS (
    SELECT
        *,
        (
            SELECT min(arrived_at) FROM changes
            WHERE sales_order_id = c.sales_order_id AND change_id > c.change_id
        ) AS outranked_at,
        (
            SELECT min(change_id) FROM changes WHERE sales_order_id = c.sales_order_id AND op = 'D'
        ) AS first_delete,
        EXISTS (FROM sales_order WHERE sales_order_id = c.sales_order_id)
            OR EXISTS (FROM changes WHERE sales_order_id = c.sales_order_id AND op = 'I') AS known
    FROM changes c
)
SELECT
    arrived_at::DATE AS arrival_date,
    op,
    count(*) AS changes,
    count(*) FILTER (deliveries > 1) AS redelivered,
    count(*) FILTER (arrived_at > outranked_at) AS overtaken,
    count(*) FILTER (change_id > first_delete) AS after_delete,
    count(sales_order_id) FILTER (NOT known) AS unknown_order,
    count(*) FILTER (sales_order_id IS NULL) AS without_order
FROM compared GROUP BY 1, 2
