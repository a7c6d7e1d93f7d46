WITH runs AS (
    SELECT
        run_id,
        lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
    FROM (
        SELECT run_id FROM order_snapshot
        INTERSECT SELECT run_id FROM run_history WHERE stage = 'extract'
    )
), fields AS (
    SELECT DISTINCT run_id, nullif(COLUMNS(* EXCLUDE (run_id)), '')
    FROM order_snapshot WHERE sales_order_id <> ''
), states AS (
    SELECT
        run_id,
        sales_order_id,
        list_sort(list(list_value(*COLUMNS(* EXCLUDE (run_id, sales_order_id))))) AS state,
        list_sort(list(DISTINCT coalesce(COLUMNS(* EXCLUDE (run_id, sales_order_id)), '')))
    FROM fields GROUP BY run_id, sales_order_id
), later AS (
    SELECT runs.*, states.* EXCLUDE (run_id) FROM runs JOIN states USING (run_id)
), earlier AS (
    SELECT runs.*, states.* EXCLUDE (run_id)
    FROM runs JOIN states ON states.run_id = previous_run_id
)
SELECT
    run_id,
    previous_run_id,
    sales_order_id,
    CASE WHEN a.state IS NULL THEN 'insert' WHEN b.state IS NULL THEN 'delete' ELSE 'update' END
        AS change,
    CASE WHEN a.state <> b.state THEN concat_ws(
        ',',
        CASE WHEN a.created_at <> b.created_at THEN 'created_at' END,
        CASE WHEN a.last_updated <> b.last_updated THEN 'last_updated' END,
        CASE WHEN a.design_id <> b.design_id THEN 'design_id' END,
        CASE WHEN a.staff_id <> b.staff_id THEN 'staff_id' END,
        CASE WHEN a.counterparty_id <> b.counterparty_id THEN 'counterparty_id' END,
        CASE WHEN a.units_sold <> b.units_sold THEN 'units_sold' END,
        CASE WHEN a.unit_price <> b.unit_price THEN 'unit_price' END,
        CASE WHEN a.currency_id <> b.currency_id THEN 'currency_id' END,
        CASE WHEN a.agreed_delivery_date <> b.agreed_delivery_date
            THEN 'agreed_delivery_date' END,
        CASE WHEN a.agreed_payment_date <> b.agreed_payment_date THEN 'agreed_payment_date' END,
        CASE WHEN a.agreed_delivery_location_id <> b.agreed_delivery_location_id
            THEN 'agreed_delivery_location_id' END
    ) END AS changed_columns
FROM earlier a FULL JOIN later b USING (run_id, previous_run_id, sales_order_id)
WHERE previous_run_id IS NOT NULL AND a.state IS DISTINCT FROM b.state
