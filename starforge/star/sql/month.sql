SELECT
    month(created_at)::INT AS "month",
    count(*) AS order_rows,
    coalesce(sum(units_sold), 0)::BIGINT AS units
FROM sales_order GROUP BY 1
