SELECT
    sales_order_id,
    created_at::DATE AS created_date,
    dayname(created_at) AS day_name,
    units_sold,
    (units_sold::DECIMAL(20, 0) * unit_price)::DECIMAL(38, 2) AS revenue,
    (
        SELECT min(counterparty_legal_name) FROM counterparty c
        WHERE c.counterparty_id = o.counterparty_id
    ) AS counterparty_legal_name,
    (SELECT min(design_name) FROM design d WHERE d.design_id = o.design_id) AS design_name,
    (SELECT min(currency_code) FROM currency WHERE currency_id = o.currency_id) AS currency_code,
    (
        SELECT min(country) FROM address WHERE address_id = o.agreed_delivery_location_id
    ) AS delivery_country,
    (
        SELECT min(department_name) FROM staff s JOIN department USING (department_id)
        WHERE s.staff_id = o.staff_id
    ) AS department_name
FROM sales_order o
