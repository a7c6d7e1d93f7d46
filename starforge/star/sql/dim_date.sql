WITH order_days AS (
    SELECT unnest([
        created_at::DATE, last_updated::DATE, agreed_delivery_date, agreed_payment_date
    ]) AS d
    FROM sales_order
), spine AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS date_id FROM order_days
)
SELECT
    date_id,
    year(date_id)::INT AS "year",
    month(date_id)::INT AS "month",
    day(date_id)::INT AS "day",
    (isodow(date_id) - 1)::INT AS "day_of_week",
    dayname(date_id) AS "day_name",
    monthname(date_id) AS "month_name",
    quarter(date_id)::INT AS "quarter"
FROM spine
