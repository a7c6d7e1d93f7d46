WITH cells AS (
    SELECT 'address' AS table_name, name AS column_name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM address) ON COLUMNS(*))
    UNION ALL
    SELECT 'counterparty' AS table_name, name AS column_name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM counterparty) ON COLUMNS(*))
    UNION ALL
    SELECT 'currency' AS table_name, name AS column_name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM currency) ON COLUMNS(*))
    UNION ALL
    SELECT 'department' AS table_name, name AS column_name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM department) ON COLUMNS(*))
    UNION ALL
    SELECT 'design' AS table_name, name AS column_name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM design) ON COLUMNS(*))
    UNION ALL
    SELECT 'sales_order' AS table_name, name AS column_name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM sales_order) ON COLUMNS(*))
    UNION ALL
    SELECT 'staff' AS table_name, name AS column_name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM staff) ON COLUMNS(*))
), sizes AS (
    SELECT 'address' AS table_name, count(*) AS row_count FROM address
    UNION ALL SELECT 'counterparty', count(*) FROM counterparty
    UNION ALL SELECT 'currency', count(*) FROM currency
    UNION ALL SELECT 'department', count(*) FROM department
    UNION ALL SELECT 'design', count(*) FROM design
    UNION ALL SELECT 'sales_order', count(*) FROM sales_order
    UNION ALL SELECT 'staff', count(*) FROM staff
)
SELECT
    table_name,
    column_name,
    ordinal_position::INT AS position,
    row_count,
    row_count - count(nullif(value, '')) AS null_count,
    coalesce(sum(length(value)) FILTER (data_type = 'VARCHAR'), 0)::BIGINT AS text_chars
FROM information_schema.columns
JOIN sizes USING (table_name)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2, 3, 4
