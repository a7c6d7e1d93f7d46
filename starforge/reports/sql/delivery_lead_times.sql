WITH countries AS (
    SELECT address_id AS agreed_delivery_location_id, min(country) AS country
    FROM address GROUP BY 1
), leads AS (
    SELECT country, created_at, (agreed_delivery_date - created_at::DATE)::INT AS lead_days
    FROM sales_order LEFT JOIN countries USING (agreed_delivery_location_id)
)
SELECT
    country,
    year(created_at)::INT AS "year",
    count(*) AS order_rows,
    avg(lead_days) AS mean_days,
    list_sort(list(lead_days))[(count(*) + 1) // 2] AS p50_days,
    list_sort(list(lead_days))[(9 * count(*) + 9) // 10] AS p90_days,
    max(lead_days) AS max_days
FROM leads WHERE lead_days >= 0
GROUP BY 1, 2
