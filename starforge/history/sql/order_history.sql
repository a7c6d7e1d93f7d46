WITH runs AS (
    SELECT
        run_id,
        lag(run_id) OVER (ORDER BY run_id) AS previous_run_id,
        lead(run_id) OVER (ORDER BY run_id) AS next_run_id,
        row_number() OVER (ORDER BY run_id) AS step
    FROM (
        SELECT run_id FROM order_snapshot
        INTERSECT SELECT run_id FROM run_history WHERE stage = 'extract'
    )
), fields AS (
    SELECT DISTINCT run_id, nullif(COLUMNS(* EXCLUDE (run_id)), '')
    FROM order_snapshot WHERE sales_order_id <> ''
), chosen AS (
    SELECT * FROM fields JOIN runs USING (run_id)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, sales_order_id
        ORDER BY last_updated DESC NULLS LAST, units_sold DESC NULLS LAST,
            unit_price DESC NULLS LAST, agreed_delivery_date DESC NULLS LAST
    ) = 1
), stretches AS (
    SELECT *, step - row_number() OVER (
        PARTITION BY sales_order_id, units_sold, unit_price, agreed_delivery_date ORDER BY step
    ) AS stretch
    FROM chosen
)
SELECT
    sales_order_id,
    row_number() OVER (PARTITION BY sales_order_id ORDER BY min(run_id))::INT AS version,
    min(run_id) AS from_run_id,
    last(next_run_id ORDER BY run_id) AS to_run_id,
    units_sold, unit_price, agreed_delivery_date
FROM stretches
GROUP BY sales_order_id, stretch, units_sold, unit_price, agreed_delivery_date
