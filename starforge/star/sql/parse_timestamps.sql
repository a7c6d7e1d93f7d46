WITH parsed AS (
    SELECT run_id, sales_order_id, [
        CASE WHEN v NOT LIKE '0000%' AND regexp_full_match(
            v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?)?'
        ) THEN try_cast(v AS TIMESTAMP) END
        FOR v IN [created_at, last_updated, agreed_delivery_date, agreed_payment_date]
    ] AS moments
    FROM order_snapshot
)
SELECT
    run_id,
    sales_order_id,
    moments[1] AS created_at,
    moments[2] AS last_updated,
    moments[3] AS agreed_delivery_date,
    moments[4] AS agreed_payment_date
FROM parsed
