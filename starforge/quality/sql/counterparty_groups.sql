WITH RECURSIVE firms AS (
    SELECT counterparty_id AS id, legal_address_id, nullif(trim(regexp_replace(
        translate(
            counterparty_legal_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), ' +', ' ', 'g'
    ), ' '), '') AS name
    FROM counterparty WHERE counterparty_id IS NOT NULL
), links AS (
    SELECT a.id, b.id AS other FROM firms a JOIN firms b USING (name)
    UNION SELECT a.id, b.id FROM firms a JOIN firms b USING (legal_address_id)
), reachable (id, other) AS (
    SELECT id, id FROM firms
    UNION SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
)
SELECT
    id AS counterparty_id,
    min(other) AS group_id,
    count(*) AS group_size,
    coalesce(sum(order_rows), 0)::BIGINT AS group_order_rows
FROM reachable
LEFT JOIN (SELECT counterparty_id AS other, count(*) AS order_rows FROM sales_order GROUP BY 1)
USING (other)
GROUP BY id
