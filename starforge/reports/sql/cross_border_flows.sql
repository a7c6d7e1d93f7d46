WITH countries AS (
    SELECT address_id AS agreed_delivery_location_id, min(country) AS country
    FROM address GROUP BY 1
), seats AS (
    SELECT counterparty_id, min(country) AS legal_country
    FROM counterparty JOIN address ON legal_address_id = address_id GROUP BY 1
)
SELECT
    legal_country,
    country AS delivery_country,
    currency_id,
    legal_country <> country AS is_cross_border,
    count(*) AS order_rows,
    coalesce(sum(units_sold::DECIMAL(20, 0) * unit_price), 0)::DECIMAL(38, 2) AS revenue
FROM sales_order
LEFT JOIN countries USING (agreed_delivery_location_id)
LEFT JOIN seats USING (counterparty_id)
GROUP BY ALL
