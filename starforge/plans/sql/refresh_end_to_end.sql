SELECT
    year(created_at)::INT AS "year",
    quarter(created_at)::INT AS "quarter",
    nullif(department_name, '') AS department_name,
    nullif(
        replace(replace(replace(currency_code, 'GBP', 'Pounds'), 'USD', 'Dollars'), 'EUR', 'Euros'),
        ''
    ) AS currency_name,
    count(*) AS row_count,
    coalesce(sum(units_sold::DECIMAL(20, 0) * unit_price), 0)::DECIMAL(38, 2) AS revenue
FROM sales_order
JOIN staff USING (staff_id)
JOIN department USING (department_id)
JOIN currency USING (currency_id)
WHERE created_at IS NOT NULL
GROUP BY 1, 2, 3, 4
