WITH years AS (
    SELECT year(created_at) AS y, count(*) AS year_rows, unnest(range(168)) AS slot
    FROM sales_order WHERE created_at IS NOT NULL GROUP BY 1
)
SELECT
    y::INT AS "year",
    (slot // 24)::INT AS day_of_week,
    (slot % 24)::INT AS "hour",
    count(created_at) AS order_rows,
    count(DISTINCT staff_id) AS sellers,
    count(created_at) / year_rows AS share
FROM years LEFT JOIN sales_order
    ON year(created_at) = y AND (isodow(created_at) - 1) * 24 + hour(created_at) = slot
GROUP BY y, slot, year_rows
