SELECT min(d) AS first_day, max(d) AS last_day
FROM (
    SELECT unnest([
        created_at::DATE, last_updated::DATE, agreed_delivery_date, agreed_payment_date
    ]) AS d
    FROM sales_order
)
