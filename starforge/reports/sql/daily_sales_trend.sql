WITH spine AS (
    SELECT
        unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE
            AS date_id
    FROM sales_order
), days AS (
    SELECT date_id, count(created_at) AS order_rows, coalesce(sum(units_sold), 0)::BIGINT AS units
    FROM spine LEFT JOIN sales_order ON created_at::DATE = date_id GROUP BY 1
)
SELECT
    *,
    (SELECT sum(units) FROM days WHERE date_id BETWEEN d.date_id - 6 AND d.date_id)::BIGINT
        AS units_7_days,
    (
        SELECT sum(units) FROM days WHERE year(date_id) = year(d.date_id) AND date_id <= d.date_id
    )::BIGINT AS units_year_to_date,
    (SELECT units FROM days WHERE date_id = d.date_id - 364) AS units_last_year
FROM days d
