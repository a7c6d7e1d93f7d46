WITH medians AS (
    SELECT
        design_id,
        currency_id,
        list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price,
        count(*) AS group_rows
    FROM sales_order WHERE unit_price IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT sales_order_id, design_id, currency_id, unit_price, median_price, group_rows
FROM sales_order JOIN medians USING (design_id, currency_id)
WHERE unit_price > 10 * median_price OR 10 * unit_price < median_price
