WITH outcomes AS (
    SELECT
        date_trunc('month', created_at)::DATE AS month_start,
        unnest([
            'units_positive', 'price_positive', 'updated_after_created',
            'delivery_after_created', 'payment_after_created'
        ]) AS rule_name,
        unnest([
            units_sold > 0, unit_price > 0, last_updated >= created_at,
            agreed_delivery_date >= created_at::DATE, agreed_payment_date >= created_at::DATE
        ]) AS holds
    FROM sales_order
)
SELECT
    month_start,
    rule_name,
    count(*) FILTER (holds) AS passed_rows,
    count(*) FILTER (NOT holds) AS failed_rows,
    count(*) FILTER (holds IS NULL) AS unknown_rows
FROM outcomes GROUP BY 1, 2
