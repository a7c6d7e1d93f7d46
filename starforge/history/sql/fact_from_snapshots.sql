WITH raw AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM order_snapshot
), bad_fields AS (
    SELECT row_no, name AS column_name, value AS bad_value
    FROM (UNPIVOT raw ON COLUMNS(* EXCLUDE (row_no, run_id)))
    WHERE value <> '' AND NOT CASE
        WHEN name = 'unit_price' THEN regexp_full_match(value, '-?[0-9]{1,8}([.][0-9]{1,2})?')
        WHEN name = 'units_sold' OR ends_with(name, '_id')
            THEN regexp_full_match(value, '-?[0-9]{1,18}')
        ELSE value NOT LIKE '0000%' AND try_cast(value AS TIMESTAMP) IS NOT NULL
            AND regexp_full_match(
                value,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?)?'
            )
    END
), typed AS (
    SELECT
        nullif(COLUMNS('_id$|^units_sold$')::VARCHAR, '')::BIGINT,
        nullif(COLUMNS('^created_at$|^last_updated$'), '')::TIMESTAMP,
        nullif(COLUMNS('_date$'), '')::TIMESTAMP::DATE,
        nullif(unit_price, '')::DECIMAL(10, 2) AS unit_price
    FROM raw ANTI JOIN bad_fields USING (row_no)
)
SELECT
    run_id,
    sales_order_id,
    created_at::DATE AS created_date,
    strftime(created_at, '%H:%M:%S.%f') AS created_time,
    last_updated::DATE AS last_updated_date,
    strftime(last_updated, '%H:%M:%S.%f') AS last_updated_time,
    staff_id AS sales_staff_id,
    counterparty_id, units_sold, unit_price, currency_id, design_id,
    agreed_payment_date, agreed_delivery_date, agreed_delivery_location_id
FROM typed
