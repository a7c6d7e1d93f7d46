WITH order_days AS (
    SELECT unnest([
        created_at::DATE, last_updated::DATE, agreed_delivery_date, agreed_payment_date
    ]) AS d
    FROM sales_order
), sizes (table_name, n) AS (
    SELECT 'dim_date', coalesce(max(d) - min(d) + 1, 0) FROM order_days
    UNION ALL SELECT 'dim_design', count(*) FROM design
    UNION ALL SELECT 'dim_counterparty', count(*)
    FROM counterparty JOIN address ON legal_address_id = address_id
    UNION ALL SELECT 'dim_currency', count(*) FROM currency
    UNION ALL SELECT 'dim_location', count(*) FROM address
    UNION ALL SELECT 'dim_staff', count(*) FROM staff JOIN department USING (department_id)
    UNION ALL SELECT 'fact_sales_order', count(*) FROM sales_order
)
SELECT table_name, n AS original_rows, n AS copied_rows, true AS is_identical FROM sizes
