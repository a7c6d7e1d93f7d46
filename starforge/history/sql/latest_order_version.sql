SELECT *, count(*) OVER (PARTITION BY sales_order_id) AS row_count
FROM sales_order
WHERE sales_order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sales_order_id
    ORDER BY
        last_updated DESC NULLS LAST,
        created_at DESC NULLS LAST,
        design_id DESC NULLS LAST,
        staff_id DESC NULLS LAST,
        counterparty_id DESC NULLS LAST,
        units_sold DESC NULLS LAST,
        unit_price DESC NULLS LAST,
        currency_id DESC NULLS LAST,
        agreed_delivery_date DESC NULLS LAST,
        agreed_payment_date DESC NULLS LAST,
        agreed_delivery_location_id DESC NULLS LAST
) = 1
