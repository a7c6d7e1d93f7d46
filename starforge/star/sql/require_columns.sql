SELECT
    'address' AS table_name,
    (SELECT count(*) FROM address) AS row_count,
    count(*) AS complete_rows
FROM address WHERE COLUMNS(*) IS NOT NULL
UNION ALL
SELECT
    'counterparty' AS table_name,
    (SELECT count(*) FROM counterparty) AS row_count,
    count(*) AS complete_rows
FROM counterparty WHERE COLUMNS(* EXCLUDE (commercial_contact, delivery_contact)) IS NOT NULL
UNION ALL
SELECT
    'currency' AS table_name,
    (SELECT count(*) FROM currency) AS row_count,
    count(*) AS complete_rows
FROM currency WHERE COLUMNS(*) IS NOT NULL
UNION ALL
SELECT
    'department' AS table_name,
    (SELECT count(*) FROM department) AS row_count,
    count(*) AS complete_rows
FROM department WHERE COLUMNS(*) IS NOT NULL
UNION ALL
SELECT
    'design' AS table_name,
    (SELECT count(*) FROM design) AS row_count,
    count(*) AS complete_rows
FROM design WHERE COLUMNS(*) IS NOT NULL
UNION ALL
SELECT
    'sales_order' AS table_name,
    (SELECT count(*) FROM sales_order) AS row_count,
    count(*) AS complete_rows
FROM sales_order WHERE COLUMNS(*) IS NOT NULL
UNION ALL
SELECT
    'staff' AS table_name,
    (SELECT count(*) FROM staff) AS row_count,
    count(*) AS complete_rows
FROM staff WHERE COLUMNS(*) IS NOT NULL
