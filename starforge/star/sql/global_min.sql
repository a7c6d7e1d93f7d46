SELECT
    min(created_at) AS created_at,
    min(last_updated) AS last_updated,
    min(agreed_delivery_date) AS agreed_delivery_date,
    min(agreed_payment_date) AS agreed_payment_date
FROM sales_order
