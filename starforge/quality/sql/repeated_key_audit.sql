WITH keys (table_name, key_value, row_count, distinct_rows) AS (
    SELECT 'address', address_id, count(*), count(DISTINCT t)
    FROM address t GROUP BY 2
    UNION ALL
    SELECT 'counterparty', counterparty_id, count(*), count(DISTINCT t)
    FROM counterparty t GROUP BY 2
    UNION ALL
    SELECT 'currency', currency_id, count(*), count(DISTINCT t)
    FROM currency t GROUP BY 2
    UNION ALL
    SELECT 'department', department_id, count(*), count(DISTINCT t)
    FROM department t GROUP BY 2
    UNION ALL
    SELECT 'design', design_id, count(*), count(DISTINCT t)
    FROM design t GROUP BY 2
    UNION ALL
    SELECT 'sales_order', sales_order_id, count(*), count(DISTINCT t)
    FROM sales_order t GROUP BY 2
    UNION ALL
    SELECT 'staff', staff_id, count(*), count(DISTINCT t)
    FROM staff t GROUP BY 2
)
SELECT *, CASE
    WHEN key_value IS NULL THEN 'null_key' WHEN distinct_rows = 1 THEN 'copies' ELSE 'conflict'
END AS problem
FROM keys WHERE key_value IS NULL OR row_count > 1
