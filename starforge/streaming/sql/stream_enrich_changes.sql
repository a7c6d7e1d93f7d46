SELECT
    change_id,
    sales_order_id,
    (
        SELECT min(counterparty_legal_name) FROM counterparty
        WHERE counterparty_id = o.counterparty_id
    ) AS counterparty_legal_name,
    (SELECT min(design_name) FROM design WHERE design_id = o.design_id) AS design_name,
    (SELECT min(currency_code) FROM currency WHERE currency_id = o.currency_id) AS currency_code,
    CASE
        WHEN counterparty_id IN (SELECT counterparty_id FROM counterparty)
            AND design_id IN (SELECT design_id FROM design)
            AND currency_id IN (SELECT currency_id FROM currency)
        THEN 'ready' ELSE 'held'
    END AS status
FROM (SELECT DISTINCT * FROM order_change WHERE op <> 'D') o
