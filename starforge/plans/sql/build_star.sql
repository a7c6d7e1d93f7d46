WITH order_days AS (
    SELECT unnest([
        created_at::DATE, last_updated::DATE, agreed_delivery_date, agreed_payment_date
    ]) AS d
    FROM sales_order
), spine AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS date_id FROM order_days
)
SELECT 'dim_date' AS table_name, 8 AS column_count, count(*) AS row_count, count(*) AS key_count
FROM spine
UNION ALL SELECT 'dim_design', 4, count(*), count(DISTINCT design_id) FROM design
UNION ALL SELECT 'dim_counterparty', 9, count(*), count(DISTINCT counterparty_id)
FROM counterparty JOIN address ON legal_address_id = address_id
UNION ALL SELECT 'dim_currency', 3, count(*), count(DISTINCT currency_id) FROM currency
UNION ALL SELECT 'dim_location', 8, count(*), count(DISTINCT address_id) FROM address
UNION ALL SELECT 'dim_staff', 6, count(*), count(DISTINCT staff_id)
FROM staff JOIN department USING (department_id)
UNION ALL SELECT 'fact_sales_order', 14, count(*), count(DISTINCT sales_order_id) FROM sales_order
