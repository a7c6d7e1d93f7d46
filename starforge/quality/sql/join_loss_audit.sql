WITH members AS (
    SELECT
        'dim_staff' AS dimension,
        staff_id AS member_id,
        department_id AS join_key,
        (SELECT count(*) FROM department d WHERE d.department_id = s.department_id) AS matches
    FROM staff s
    UNION ALL
    SELECT
        'dim_counterparty',
        counterparty_id,
        legal_address_id,
        (SELECT count(*) FROM address WHERE address_id = legal_address_id)
    FROM counterparty
)
SELECT
    dimension, member_id, join_key, count(*) AS source_rows, matches,
    CASE WHEN matches = 0 THEN 'dropped' ELSE 'multiplied' END AS effect
FROM members WHERE matches <> 1
GROUP BY dimension, member_id, join_key, matches
