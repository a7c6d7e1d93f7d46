WITH stored AS (
    SELECT unnest([
        created_at::DATE, last_updated::DATE, agreed_delivery_date, agreed_payment_date
    ]) AS d
    FROM sales_order
), needed AS (
    SELECT unnest([
        created_at::DATE, last_updated::DATE, agreed_delivery_date, agreed_payment_date
    ]) AS d
    FROM order_change WHERE op <> 'D'
    UNION ALL SELECT d FROM stored
), spine AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS date_id FROM needed
)
SELECT
    date_id,
    year(date_id)::INT AS "year",
    month(date_id)::INT AS "month",
    day(date_id)::INT AS "day",
    (isodow(date_id) - 1)::INT AS "day_of_week",
    dayname(date_id) AS "day_name",
    monthname(date_id) AS "month_name",
    quarter(date_id)::INT AS "quarter",
    coalesce(
        date_id NOT BETWEEN (SELECT min(d) FROM stored) AND (SELECT max(d) FROM stored), true
    ) AS is_new
FROM spine
