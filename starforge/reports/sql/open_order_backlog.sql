WITH countries AS (
    SELECT address_id AS agreed_delivery_location_id, min(country) AS country
    FROM address GROUP BY 1
), open_days AS (
    SELECT
        country,
        units_sold,
        unnest(range(created_at::DATE, agreed_delivery_date, INTERVAL 1 DAY))::DATE AS date_id
    FROM sales_order LEFT JOIN countries USING (agreed_delivery_location_id)
)
SELECT country, date_id, count(*) AS open_rows, coalesce(sum(units_sold), 0)::BIGINT AS open_units
FROM open_days GROUP BY 1, 2
