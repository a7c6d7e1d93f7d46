WITH matches AS (
    SELECT staff_id, min(department_name) AS department_name
    FROM staff JOIN department USING (department_id) GROUP BY 1
), selling AS (
    SELECT staff_id, count(*) AS order_rows, min(created_at) AS first_order_at
    FROM sales_order GROUP BY 1
)
SELECT
    ids.staff_id,
    CASE
        WHEN matches.staff_id IS NOT NULL THEN 'matched'
        WHEN ids.staff_id IN (SELECT staff_id FROM staff) THEN 'no_department'
        ELSE 'placeholder'
    END AS origin,
    coalesce(department_name, 'Unknown') AS department_name,
    coalesce(order_rows, 0) AS order_rows,
    first_order_at
FROM (SELECT staff_id FROM staff UNION SELECT staff_id FROM sales_order) ids
LEFT JOIN matches ON matches.staff_id = ids.staff_id
LEFT JOIN selling ON selling.staff_id = ids.staff_id
WHERE ids.staff_id IS NOT NULL
