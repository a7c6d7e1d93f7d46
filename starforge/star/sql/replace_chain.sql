SELECT
    currency_id,
    order_rows,
    currency_code,
    replace(replace(replace(currency_code, 'GBP', 'Pounds'), 'USD', 'Dollars'), 'EUR', 'Euros')
        AS currency_name
FROM (SELECT currency_id, count(*) AS order_rows FROM sales_order GROUP BY 1)
LEFT JOIN (SELECT currency_id, min(currency_code) AS currency_code FROM currency GROUP BY 1)
USING (currency_id)
