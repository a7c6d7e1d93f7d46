WITH members AS (
    SELECT 'dim_design' AS dimension, design_id AS id FROM design
    UNION ALL SELECT 'dim_currency', currency_id FROM currency
    UNION ALL SELECT 'dim_location', address_id FROM address
    UNION ALL SELECT 'dim_staff', staff_id FROM staff JOIN department USING (department_id)
    UNION ALL SELECT 'dim_counterparty', counterparty_id
    FROM counterparty JOIN address ON legal_address_id = address_id
), used AS (
    SELECT 'dim_design' AS dimension, design_id AS id FROM sales_order
    UNION ALL SELECT 'dim_currency', currency_id FROM sales_order
    UNION ALL SELECT 'dim_location', agreed_delivery_location_id FROM sales_order
    UNION ALL SELECT 'dim_staff', staff_id FROM sales_order
    UNION ALL SELECT 'dim_counterparty', counterparty_id FROM sales_order
)
SELECT
    dimension,
    id AS key_value,
    CASE
        WHEN id IS NULL THEN 'null_key'
        WHEN dimension = 'dim_staff' AND id IN (SELECT staff_id FROM staff)
            OR dimension = 'dim_counterparty' AND id IN (SELECT counterparty_id FROM counterparty)
            THEN 'lost_in_join'
        ELSE 'not_in_source'
    END AS cause,
    count(*) AS fact_rows
FROM used ANTI JOIN members USING (dimension, id)
GROUP BY dimension, id
