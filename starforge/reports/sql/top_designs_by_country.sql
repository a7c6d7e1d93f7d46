WITH countries AS (
    SELECT address_id AS agreed_delivery_location_id, min(country) AS country
    FROM address GROUP BY 1
), totals AS (
    SELECT country, design_id, sum(units_sold)::BIGINT AS units, count(*) AS order_rows
    FROM sales_order JOIN countries USING (agreed_delivery_location_id)
    WHERE country IS NOT NULL AND design_id IS NOT NULL AND units_sold IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY units DESC, design_id)::INT AS position,
    design_id,
    (SELECT min(design_name) FROM design WHERE design_id = totals.design_id) AS design_name,
    units,
    order_rows
FROM totals
QUALIFY position <= 5
