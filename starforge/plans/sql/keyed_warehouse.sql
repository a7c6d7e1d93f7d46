WITH orders AS (
    SELECT * FROM sales_order WHERE sales_order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sales_order_id
        ORDER BY last_updated DESC, created_at DESC, design_id DESC, staff_id DESC,
            counterparty_id DESC, units_sold DESC, unit_price DESC, currency_id DESC,
            agreed_delivery_date DESC, agreed_payment_date DESC, agreed_delivery_location_id DESC
    ) = 1
), order_days AS (
    SELECT unnest([
        created_at::DATE, last_updated::DATE, agreed_delivery_date, agreed_payment_date
    ]) AS d
    FROM orders
), keys (table_name, column_count, id, is_member) AS (
    SELECT 'dim_design', 5, design_id, true FROM design
    UNION ALL SELECT 'dim_design', 5, design_id, false FROM orders
    UNION ALL SELECT 'dim_counterparty', 10, counterparty_id, true FROM counterparty
    UNION ALL SELECT 'dim_counterparty', 10, counterparty_id, false FROM orders
    UNION ALL SELECT 'dim_currency', 4, currency_id, true FROM currency
    UNION ALL SELECT 'dim_currency', 4, currency_id, false FROM orders
    UNION ALL SELECT 'dim_location', 9, address_id, true FROM address
    UNION ALL SELECT 'dim_location', 9, agreed_delivery_location_id, false FROM orders
    UNION ALL SELECT 'dim_staff', 7, staff_id, true FROM staff
    UNION ALL SELECT 'dim_staff', 7, staff_id, false FROM orders
    UNION ALL SELECT
        unnest(['dim_design', 'dim_counterparty', 'dim_currency', 'dim_location', 'dim_staff']),
        unnest([5, 10, 4, 9, 7]), NULL, NULL
)
SELECT
    table_name,
    column_count,
    count(DISTINCT id) AS row_count,
    row_count AS key_count,
    row_count - count(DISTINCT id) FILTER (is_member) AS placeholders
FROM keys GROUP BY 1, 2
UNION ALL SELECT 'dim_date', 8, coalesce(max(d) - min(d) + 1, 0) AS n, n, 0 FROM order_days
UNION ALL SELECT 'fact_sales_order', 14, count(*), count(*), 0 FROM orders
UNION ALL SELECT 'orders_without_id', 14, count(*), 0, 0 FROM sales_order WHERE sales_order_id IS NULL
