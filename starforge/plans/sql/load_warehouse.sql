WITH order_days AS (
    SELECT unnest([
        created_at::DATE, last_updated::DATE, agreed_delivery_date, agreed_payment_date
    ]) AS d
    FROM sales_order
), spine AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS date_id FROM order_days
)
SELECT
    'dim_date' AS table_name,
    1 AS load_position,
    count(*) AS row_count,
    0::DECIMAL(38, 2) AS price_total
FROM spine
UNION ALL SELECT 'dim_design', 2, count(*), 0 FROM design
UNION ALL SELECT 'dim_counterparty', 3, count(*), 0
FROM counterparty JOIN address ON legal_address_id = address_id
UNION ALL SELECT 'dim_currency', 4, count(*), 0 FROM currency
UNION ALL SELECT 'dim_location', 5, count(*), 0 FROM address
UNION ALL SELECT 'dim_staff', 6, count(*), 0 FROM staff JOIN department USING (department_id)
UNION ALL SELECT 'fact_sales_order', 7, count(*), coalesce(sum(unit_price), 0) FROM sales_order
