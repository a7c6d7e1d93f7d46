SELECT
    currency_id,
    CASE grouping(y, q, m)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all'
    END AS level,
    y::INT AS "year",
    q::INT AS "quarter",
    m::INT AS "month",
    count(*) AS order_rows,
    count(DISTINCT counterparty_id) AS buyers,
    coalesce(sum(units_sold), 0)::BIGINT AS units,
    coalesce(sum(units_sold::DECIMAL(20, 0) * unit_price), 0)::DECIMAL(38, 2) AS revenue
FROM (
    SELECT *, year(created_at) AS y, quarter(created_at) AS q, month(created_at) AS m
    FROM sales_order WHERE created_at IS NOT NULL
)
GROUP BY currency_id, ROLLUP (y, q, m)
