SELECT
    currency_id,
    currency_code,
    replace(replace(replace(currency_code, 'GBP', 'Pounds'), 'USD', 'Dollars'), 'EUR', 'Euros')
        AS currency_name
FROM currency
