WITH deciding AS (
    SELECT * FROM order_change WHERE sales_order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY change_id DESC) = 1
), merged AS (
    SELECT * FROM sales_order ANTI JOIN deciding USING (sales_order_id)
    UNION ALL SELECT * EXCLUDE (change_id, arrived_at, op) FROM deciding WHERE op <> 'D'
)
SELECT
    sales_order_id,
    created_at::DATE AS created_date,
    strftime(created_at, '%H:%M:%S.%f') AS created_time,
    last_updated::DATE AS last_updated_date,
    strftime(last_updated, '%H:%M:%S.%f') AS last_updated_time,
    staff_id AS sales_staff_id,
    counterparty_id, units_sold, unit_price, currency_id, design_id,
    agreed_payment_date, agreed_delivery_date, agreed_delivery_location_id
FROM merged
