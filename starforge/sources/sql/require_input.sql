SELECT 'address' AS table_name, count(*) AS row_count FROM address
UNION ALL SELECT 'counterparty', count(*) FROM counterparty
UNION ALL SELECT 'currency', count(*) FROM currency
UNION ALL SELECT 'department', count(*) FROM department
UNION ALL SELECT 'design', count(*) FROM design
UNION ALL SELECT 'sales_order', count(*) FROM sales_order
UNION ALL SELECT 'staff', count(*) FROM staff
