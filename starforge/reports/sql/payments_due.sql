WITH due AS (
    SELECT
        *,
        units_sold::DECIMAL(20, 0) * unit_price AS amount,
        agreed_payment_date - DATE '2024-12-31' AS days_left
    FROM sales_order WHERE created_at::DATE <= DATE '2024-12-31'
)
SELECT
    counterparty_id,
    currency_id,
    count(*) AS order_rows,
    coalesce(sum(amount) FILTER (days_left <= 30), 0) AS due_1_30,
    coalesce(sum(amount) FILTER (days_left BETWEEN 31 AND 60), 0) AS due_31_60,
    coalesce(sum(amount) FILTER (days_left > 60), 0) AS due_later,
    min(agreed_payment_date) AS next_due_date
FROM due WHERE days_left > 0 AND amount IS NOT NULL
GROUP BY 1, 2
