SELECT
    max(created_at) AS created_at,
    max(last_updated) AS last_updated,
    max(agreed_delivery_date) AS agreed_delivery_date,
    max(agreed_payment_date) AS agreed_payment_date
FROM sales_order
