SELECT
    (isodow(created_at) - 1)::INT AS "day_of_week",
    count(*) AS order_rows,
    coalesce(sum(units_sold), 0)::BIGINT AS units
FROM sales_order GROUP BY 1
