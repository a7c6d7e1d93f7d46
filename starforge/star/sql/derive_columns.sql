SELECT
    sales_order_id,
    created_at,
    year(created_at)::INT AS "year",
    month(created_at)::INT AS "month",
    day(created_at)::INT AS "day",
    (isodow(created_at) - 1)::INT AS "day_of_week",
    dayname(created_at) AS "day_name",
    monthname(created_at) AS "month_name",
    quarter(created_at)::INT AS "quarter"
FROM sales_order
