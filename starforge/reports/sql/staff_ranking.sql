WITH posts AS (
    SELECT staff_id, min(department_id) AS department_id
    FROM staff JOIN department USING (department_id) GROUP BY 1
), names AS (
    SELECT department_id, min(department_name) AS department_name FROM department GROUP BY 1
), totals AS (
    SELECT
        year(created_at)::INT AS "year", currency_id, department_id, department_name, staff_id,
        coalesce(sum(units_sold::DECIMAL(20, 0) * unit_price), 0)::DECIMAL(38, 2) AS revenue
    FROM sales_order JOIN posts USING (staff_id) JOIN names USING (department_id)
    WHERE created_at IS NOT NULL AND currency_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER (PARTITION BY "year", currency_id, department_id ORDER BY revenue DESC)::INT
        AS sales_rank,
    sum(revenue) OVER (PARTITION BY "year", currency_id, department_id) AS department_revenue
FROM totals
QUALIFY sales_rank <= 10
