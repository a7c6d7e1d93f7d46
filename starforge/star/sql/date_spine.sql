WITH order_days AS (
    SELECT unnest([
        created_at::DATE, last_updated::DATE, agreed_delivery_date, agreed_payment_date
    ]) AS d
    FROM sales_order
), spine AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS date_id FROM order_days
)
SELECT date_id FROM spine
