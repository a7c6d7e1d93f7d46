SELECT
    sales_order_id,
    created_at::DATE AS created_date,
    strftime(created_at, '%H:%M:%S.%f') AS created_time,
    last_updated::DATE AS last_updated_date,
    strftime(last_updated, '%H:%M:%S.%f') AS last_updated_time,
    staff_id AS sales_staff_id,
    counterparty_id, units_sold, unit_price, currency_id, design_id,
    agreed_payment_date, agreed_delivery_date, agreed_delivery_location_id
FROM (
    SELECT * FROM sales_order
    UNION ALL BY NAME SELECT DISTINCT * FROM order_change WHERE op = 'I'
)
