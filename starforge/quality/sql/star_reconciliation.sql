WITH weighted AS (
    SELECT
        *,
        (SELECT count(*) FROM design WHERE design_id = o.design_id)
        * (SELECT count(*) FROM currency WHERE currency_id = o.currency_id)
        * (SELECT count(*) FROM address WHERE address_id = o.agreed_delivery_location_id)
        * (
            SELECT count(*) FROM staff JOIN department USING (department_id)
            WHERE staff_id = o.staff_id
        )
        * (
            SELECT count(*) FROM counterparty JOIN address ON legal_address_id = address_id
            WHERE counterparty_id = o.counterparty_id
        ) AS weight
    FROM sales_order o
)
SELECT
    date_trunc('month', created_at)::DATE AS month_start,
    currency_id,
    count(*) AS source_rows,
    count(*) FILTER (weight = 0) AS lost_rows,
    sum(weight)::BIGINT AS joined_rows,
    coalesce(sum(units_sold::DECIMAL(20, 0) * unit_price), 0)::DECIMAL(38, 2) AS source_revenue,
    coalesce(sum((units_sold::HUGEINT * weight)::DECIMAL(28, 0) * unit_price), 0)::DECIMAL(38, 2)
        AS joined_revenue
FROM weighted GROUP BY 1, 2
